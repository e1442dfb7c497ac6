"""mirrorfold: clean, deduplicate and mirror operational data with Spark.

Three bodies of work share one package:

* warehouse layers: load raw person records, stage them and build the person
  dimension, with data-quality checks along the way;
* entity resolution: Fellegi-Sunter record linkage (blocking, fuzzy comparison,
  expectation-maximisation training, scoring and connected-component clustering);
* change-data egress: turn a decoded logical-replication stream into per-table
  micro-batch files, full reloads and a file registry, in batch or with
  Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions in ``operators``; the
named jobs that read input tables and compose them live in ``plans``.
"""

__version__ = "0.1.0"
