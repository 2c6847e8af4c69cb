"""Exact split quotas, seeded order and distributed ranking against brute force in Python."""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal
import random

import pytest
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.operators import corpus as C
from triagekit.operators.ordering import exact_quantiles, global_position
from triagekit.sources.tables import CHECKPOINT


def test_published_split_sizes():
    held, test = C.split_quotas({"a": 5000, "b": 4000, "c": 2227}, 0.15, 0.15)
    assert sum(held.values()) == 3369 and sum(test.values()) == 1685
    assert 11227 - sum(held.values()) == 7858


def test_second_stage_quotas():
    test = C.allocate({"normal": 1501, "atenção": 1462, "urgente": 406}, 1685)
    assert test == {"normal": 751, "atenção": 731, "urgente": 203}


def test_share_and_class_errors():
    with pytest.raises(ValueError):
        C.check_shares(0.70, 0.20, 0.20)
    with pytest.raises(ValueError):
        C.check_shares(1.0, 0.0, 0.0)
    with pytest.raises(ValueError):
        C.allocate({"a": 10, "b": 1}, 3)


def largest_remainders(counts, draws):
    """Deal draws one at a time to the class that is furthest below its share."""
    total = sum(counts.values())
    dealt = {c: Decimal(n * draws) // total for c, n in counts.items()}
    while sum(dealt.values()) < draws:
        dealt[min(dealt, key=lambda c: (dealt[c] - Decimal(counts[c] * draws) / total, c))] += 1
    return dealt


def brute_split(rows, shares=(0.70, 0.15, 0.15), seed=42):
    """Reference split computed row by row in Python."""
    counts = {}
    for _, lvl in rows:
        counts[lvl] = counts.get(lvl, 0) + 1
    v, t = (Decimal(str(x)) for x in shares[1:])
    held = largest_remainders(counts, math.ceil((v + t) * len(rows)))
    test = largest_remainders(held, math.ceil(t / (v + t) * sum(held.values())))
    out = {}
    for lvl in counts:
        texts = sorted((t for t, l in rows if l == lvl),
                       key=lambda t: (hashlib.md5(f"{seed}:split:{t}".encode()).hexdigest(), t))
        for i, t in enumerate(texts):
            out[t] = "test" if i < test[lvl] else "validation" if i < held[lvl] else "train"
    return out


def labelled(spark, n, weights, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lvl = rnd.choices(LEVELS, weights)[0]
        rows.append((i, f"text {i} ß{rnd.random()}", lvl, 0.5, 0.5, 0.5, "urgent", 3, False, "1", "x", "train", "m", 0.7, 512))
    return rows, spark.createDataFrame(rows, CHECKPOINT)


@pytest.mark.parametrize("shares", [(0.70, 0.15, 0.15), (0.60, 0.20, 0.20)])
def test_split_matches_brute_force(spark, shares):
    rows, df = labelled(spark, 400, [0.45, 0.40, 0.15])
    got = {r["medical_abstract"]: r["split"] for r in C.stratified_split(df, *shares).collect()}
    assert got == brute_split([(r[1], r[2]) for r in rows], shares)
    sizes = {s: sum(1 for v in got.values() if v == s) for s in ("train", "validation", "test")}
    assert abs(sizes["train"] - 400 * shares[0]) <= 2 and abs(sizes["test"] - 400 * shares[2]) <= 2
    report = {(r["split_a"], r["split_b"]): r["n_shared"] for r in C.leakage_check(
        spark.createDataFrame([(v, k) for k, v in got.items()], "split string, medical_abstract string")).collect()}
    assert set(report.values()) == {0}


def test_split_stable_under_repartitioning_and_ranking_path(spark):
    _, df = labelled(spark, 300, [0.5, 0.3, 0.2])
    a = {r["medical_abstract"]: r["split"] for r in C.stratified_split(df.repartition(1)).collect()}
    b = {r["medical_abstract"]: r["split"] for r in C.stratified_split(df.repartition(13)).collect()}
    c = {r["medical_abstract"]: r["split"] for r in C.stratified_split(df.repartition(5)).collect()}
    assert a == b == c


def test_global_position_with_a_hot_value(spark):
    rnd = random.Random(3)
    values = [0.5] * 400 + [rnd.random() for _ in range(800)]  # a third of the rows share one value
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    got = {r["id"]: r["position"] for r in global_position(df, [F.col("v"), F.col("id")]).collect()}
    expected = {i: p for p, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_exact_quantiles_match_python(spark):
    rnd = random.Random(5)
    rows = [("a", rnd.expovariate(1.0)) for _ in range(501)] + [("b", 2.0)] * 10 + [("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["p"]): r["x"] for r in exact_quantiles(df, ["g"], "x", [0.5, 0.95], "linear").collect()}
    low = {(r["g"], r["p"]): r["x"] for r in exact_quantiles(df, ["g"], "x", [0.95], "lower").collect()}
    for g in ("a", "b"):
        xs = sorted(x for k, x in rows if k == g)
        for p in (0.5, 0.95):
            at = p * (len(xs) - 1)
            lo, hi = math.floor(at), math.ceil(at)
            assert got[(g, p)] == pytest.approx(xs[lo] + (xs[hi] - xs[lo]) * (at - lo), rel=1e-12)
        assert low[(g, 0.95)] == xs[math.floor(0.95 * (len(xs) - 1))]


def test_seeded_shuffle_depends_on_seed_only(spark):
    texts = spark.createDataFrame([(f"t{i}",) for i in range(50)] + [("",)], "medical_abstract string")
    a = [r["medical_abstract"] for r in C.seeded_shuffle(texts.repartition(5), 42).orderBy("position").collect()]
    b = [r["medical_abstract"] for r in C.seeded_shuffle(texts.repartition(2), 42).orderBy("position").collect()]
    c = [r["medical_abstract"] for r in C.seeded_shuffle(texts, 7).orderBy("position").collect()]
    expected = sorted([f"t{i}" for i in range(50)] + [""], key=lambda t: (hashlib.md5(f"42:{t}".encode()).hexdigest(), t))
    assert a == b == expected and c != a
    sample = [r["medical_abstract"] for r in C.seeded_sample(texts, 10, 42).orderBy("position").collect()]
    assert sample == sorted([f"t{i}" for i in range(50)] + [""],
                            key=lambda t: (hashlib.md5(f"42:sample:{t}".encode()).hexdigest(), t))[:10]
    assert C.seeded_sample(texts, 500, 42).count() == 51


def test_quantiles_narrow_down_to_the_exact_value(spark, monkeypatch):
    from triagekit.operators import ordering

    monkeypatch.setattr(ordering, "LAST_VALUES", 3)
    monkeypatch.setattr(ordering, "GRID", 4)
    rnd = random.Random(11)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(300)] + [("b", rnd.gauss(0, 1)) for _ in range(177)] + [("b", 0.25)] * 90 + [("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    out = exact_quantiles(df, ["g"], "x", probs, "linear")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")  # reading the result later, dealt otherwise, changes nothing
    got = {(r["g"], r["p"]): r["x"] for r in out.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    for g in ("a", "b"):
        xs = sorted(x for k, x in rows if k == g and x is not None)
        for p in probs:
            at = p * (len(xs) - 1)
            lo, hi = math.floor(at), math.ceil(at)
            assert got[(g, p)] == pytest.approx(xs[lo] + (xs[hi] - xs[lo]) * (at - lo), rel=1e-12, abs=1e-12)


def test_quotas_worked_out_by_hand():
    # 12 draws of 40 rows: shares 2.4, 8.4 and 1.2; the two equal remainders go by name.
    assert C.allocate({"normal": 8, "urgente": 28, "atenção": 4}, 12) == {"atenção": 1, "normal": 3, "urgente": 8}
    assert C.allocate({"normal": 28, "atenção": 8, "urgente": 4}, 12) == {"atenção": 3, "normal": 8, "urgente": 1}
    held, test = C.split_quotas({"a": 50, "b": 50}, 0.1, 0.2)
    assert (held, test) == ({"a": 15, "b": 15}, {"a": 10, "b": 10})


@pytest.mark.parametrize("mode", ["linear", "lower"])
def test_quantiles_of_a_null_group(spark, mode):
    rows = [(None, float(v)) for v in range(11)] + [("a", 5.0)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.5], mode)
    assert {(r["g"], r["n"], r["v"]) for r in got.collect()} == {(None, 11, 5.0), ("a", 1, 5.0)}
