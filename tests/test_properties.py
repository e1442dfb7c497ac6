"""Properties that must hold for any input, checked with generated cases."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorfold.functions.lsn import format_lsn, parse_lsn
from mirrorfold.functions.similarity import jaro, jaro_winkler
from mirrorfold.operators import linkage as L
from mirrorfold.plans import linkage as P

words = st.text(alphabet="abcdeéü ", min_size=0, max_size=12)


@given(words, words)
@settings(max_examples=300, deadline=None)
def test_similarity_is_symmetric_and_bounded(a, b):
    assert abs(jaro(a, b) - jaro(b, a)) < 1e-12
    assert 0.0 <= jaro(a, b) <= jaro_winkler(a, b) <= 1.0
    if a and a == b:
        assert jaro(a, b) == 1.0


@given(st.lists(st.integers(min_value=0, max_value=2 ** 63 - 1), min_size=1, max_size=40))
@settings(max_examples=20, deadline=None)
def test_lsn_text_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    back = df.select("v", parse_lsn(format_lsn("v")).alias("w")).collect()
    assert all(r.v == r.w for r in back)


def test_candidates_do_not_depend_on_partitioning(spark, odd_dir):
    records = P.person_records(spark, odd_dir).cache()
    one = L.candidate_pairs(records.repartition(1)).select("unique_id_l", "unique_id_r", "match_key")
    many = L.candidate_pairs(records.repartition(13)).select("unique_id_l", "unique_id_r", "match_key")
    assert one.count() == many.count() and one.exceptAll(many).isEmpty()
