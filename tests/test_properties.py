"""Property tests: quota allocation, the three-level rule, and partition-count invariance."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from datadirs import data_dir
from compare import normalize
from triagekit.operators import corpus as C


@given(st.dictionaries(st.sampled_from(["normal", "atenção", "urgente", "x"]), st.integers(2, 10_000), min_size=1),
       st.floats(0.01, 0.99))
@settings(max_examples=300, deadline=None)
def test_allocation_is_proportional_and_exact(counts, share):
    total = sum(counts.values())
    k = math.ceil(share * total)
    quota = C.allocate(counts, k)
    assert sum(quota.values()) == k
    for c, m in counts.items():
        assert abs(quota[c] - m * k / total) < 1.0 + 1e-9
        assert 0 <= quota[c] <= m


def three_level_python(u, n, t):
    if u is None or n is None or u != u or n != n:
        return None
    return "urgente" if u >= t else "normal" if n >= t else "atenção"


@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(0, 1)), st.one_of(st.none(), st.floats(0, 1))),
                min_size=1, max_size=30),
       st.sampled_from([0.51, 0.6, 0.7, 0.8, 1.0]))
@settings(max_examples=25, deadline=None)
def test_three_level_rule_matches_python(spark, pairs, t):
    from triagekit.functions.levels import three_level

    df = spark.createDataFrame(pairs, "u double, n double")
    got = [r[0] for r in df.select(three_level("u", "n", t)).collect()]
    assert got == [three_level_python(u, n, t) for u, n in pairs]


REPORTS = ["consolidate_texts", "clean_labeled", "seeded_shuffle", "score_rank_curve", "confidence_by_class",
           "latency_summary", "counter_series", "quality_profile"]


@pytest.mark.parametrize("name", REPORTS)
def test_same_result_under_other_partition_counts(spark, name):
    from triagekit.plans import corpus_reports, evaluation_reports

    fn = getattr(corpus_reports, name, None) or getattr(evaluation_reports, name)
    folder = data_dir("odd")
    results = []
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = fn(spark, folder)
            results.append(sorted((tuple(normalize(r[c]) for c in sorted(df.columns)) for r in df.collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert results[0] == results[1]
