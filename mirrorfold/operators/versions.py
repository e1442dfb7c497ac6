"""Row history from a change stream: versions with the log range in which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfold.operators.changes import key_events
from mirrorfold.operators.ranking import next_in_order, running_total


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version of every row: valid from its change's LSN to that of the next change of its key.

    ``valid_to`` is NULL while the row lives. A key's changes are spread over as
    many tasks as they need.
    """
    events = key_events(changes, carry=("commit_ts",))
    ended = next_in_order(events, F.struct("lsn", "commit_ts"), ["lsn"], ["table_name", "id"], "_next")
    return ended.where("kind = 'set'").select(
        "table_name", "id", F.col("lsn").alias("valid_from"), F.col("_next.lsn").alias("valid_to"),
        F.col("commit_ts").alias("from_ts"), F.col("_next.commit_ts").alias("to_ts"), F.col("payload").alias("data"))


def valid_at(rows: DataFrame, versions: DataFrame, key: str, at: str, name: str = "version") -> DataFrame:
    """Add the version of row ``key`` that was valid at LSN ``at``, as a struct; NULL if there was none.

    ``versions`` are those of one table. Both sides are put in log order once, and
    the latest version so far is carried forward, so a key with many rows and many
    versions is never joined pair by pair. ``at`` must be unique for each key.
    """
    version = F.struct("valid_from", "valid_to", "data")
    both = (rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
            .unionByName(versions.select(F.col("id").alias("_key"), F.col("valid_from").alias("_at"), version.alias("_version")),
                         allowMissingColumns=True)
            .withColumn("_is_version", F.col("_version").isNotNull()))
    latest = running_total(both, "_version", ["_at", "_is_version"], ["_key"], "_latest", fold=F.max, merge=F.greatest)
    alive = F.col("_latest.valid_to").isNull() | (F.col("_latest.valid_to") > F.col("_at"))
    return latest.where("not _is_version").select("_row.*", F.when(alive, F.col("_latest")).alias(name))
