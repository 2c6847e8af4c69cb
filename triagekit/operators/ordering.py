"""Exact global positions and quantiles without a single-task window.

``row_number()`` over a window with no partition runs in one task.  Here the
rows are range-partitioned and sorted by the full order (so a value shared by a
third of the rows is still split across tasks by the later order columns),
each row takes its index inside its partition, and a per-partition offset
table (one row per partition, so its size is bounded by the partition count)
is broadcast back.  The sorted rows, with their partition id and index, are
written once to the shared folder and read back, which cuts the lineage and
makes the counts and the indexes come from the same stored values however
the written files are later split into tasks.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import run_dir

# Quantiles: bounds per narrowing step, and distinct values left for the last one.
GRID = 100
LAST_VALUES = 10_000


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the zero-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'ranking')}/sorted"
    (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .write.mode("overwrite").parquet(path)
    )
    sorted_rows = spark.read.parquet(path)
    offsets = (
        sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local_index).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def rows_at(df: DataFrame, group: str, key: str, tie: str, wanted: dict[object, list[int]]) -> dict[tuple, tuple]:
    """``(key, tie)`` of the rows at the ``wanted`` zero-based positions of each group, ordered by both.

    ``key`` is an evenly spread hexadecimal digest.  Rows are counted by the
    first four digits (65,536 counts per group at most reach the driver), and
    only rows whose digits hold a wanted position are ranked.  Positions
    beyond a group's end have no entry.
    """
    head = F.substring(key, 1, 4)
    counts: dict[object, list[tuple[str, int]]] = {}
    for name, digits, n in df.groupBy(group, head.alias("_head")).count().collect():
        counts.setdefault(name, []).append((digits, n))
    places: dict[tuple, list[tuple[object, int]]] = {}
    for name, positions in wanted.items():
        before = 0
        for digits, n in sorted(counts.get(name, [])):
            for position in positions:
                if before <= position < before + n:
                    places.setdefault((name, digits), []).append((position, position - before))
            before += n
    if not places:
        return {}
    spark = df.sparkSession
    kind = df.schema[group].dataType.simpleString()
    spots = spark.createDataFrame(
        [(name, digits, p, local) for (name, digits), found in places.items() for p, local in found],
        f"_name {kind}, _digits string, _position long, _local long")
    # One row per wanted position.
    near = df.select(F.col(group).alias("_name"), head.alias("_digits"), F.col(key).alias("_k"), F.col(tie).alias("_t")).join(
        F.broadcast(spots.select("_name", "_digits").distinct()), ["_name", "_digits"])
    rank = F.row_number().over(Window.partitionBy("_name", "_digits").orderBy("_k", "_t")) - 1
    found = near.withColumn("_local", rank.cast("bigint")).join(F.broadcast(spots), ["_name", "_digits", "_local"])
    return {(r["_name"], r["_position"]): (r["_k"], r["_t"]) for r in found.collect()}


def running_sums(df: DataFrame, groups: list[str], order: Column, values: list[str]) -> DataFrame:
    """Add ``<value>_upto``: the sum of each of ``values`` over the rows of its group up to this one.

    Rows are sorted across tasks and summed within each; what earlier tasks hold
    of a group (a row per task and group) is added, so no group has to fit in one
    task.  ``order`` must tell the rows of a group apart.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'running-sums')}/sorted"
    df.orderBy(*groups, order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*groups, "_pid").agg(*[F.sum(v).alias(v) for v in values]).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_pid").alias("_task"),
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    same = reduce(and_, (F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)), F.col("_pid") == F.col("_task"))
    within = Window.partitionBy(*groups, "_pid").orderBy(order)
    summed = rows.select("*", *[F.sum(v).over(within).alias(f"_within_{v}") for v in values])
    return summed.join(F.broadcast(offsets), same).select(
        *df.columns, *[(F.col(f"_before_{v}") + F.col(f"_within_{v}")).alias(f"{v}_upto") for v in values])


def comes_before(key: str, tie: str, row: tuple | None) -> Column:
    """Whether a row sorts before ``row`` by key and tie; every row does if there is none."""
    if row is None:
        return F.lit(True)
    return (F.col(key) < F.lit(row[0])) | ((F.col(key) == F.lit(row[0])) & (F.col(tie) < F.lit(row[1])))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float], mode: str = "linear") -> DataFrame:
    """Exact quantiles of ``value`` per group, without sorting whole groups.

    ``linear``: the value interpolated at zero-based position p·(n-1) of the
    ascending values.  ``lower``: the element at index floor(p·(n-1)).  Null
    values are ignored; a null group key is a group of its own.

    Rows are counted per distinct value and the counts written once, so a
    value that many rows share is one row from then on.  Each step cuts the
    range around every target at approximate quantiles of the distinct values,
    counts exactly what lies between the cuts and keeps the part that holds the target; the last
    few thousand values are summed in order.  Groups and probabilities are few.
    Returns groups, p, n and the quantile ``value``.
    """
    if mode not in ("linear", "lower"):
        raise ValueError("mode must be 'linear' or 'lower'")
    spark = df.sparkSession
    path = f"{run_dir(spark, 'quantiles')}/counts"
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counted.write.parquet(path)
    counts = spark.read.parquet(path)
    kinds = [df.schema[g].dataType.simpleString() for g in groups]
    keys = ", ".join(f"`{g}` {kind}" for g, kind in zip(groups, kinds))
    same_group = reduce(and_, (F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)), F.lit(True))
    targets = []
    for row in counts.groupBy(*groups).agg(F.sum("_n").alias("n")).collect():
        for p in probs:
            at = p * (row["n"] - 1)
            for position in {math.floor(at), math.ceil(at)}:
                targets.append({"key": tuple(row[g] for g in groups), "p": float(p), "n": row["n"], "at": at, "position": position,
                                "low": None, "high": None, "below": 0})
    found: dict[int, float] = {}
    while len(found) < len(targets):
        open_ = [(i, *t["key"], t["low"], t["high"], t["position"] - t["below"]) for i, t in enumerate(targets) if i not in found]
        ranges = spark.createDataFrame(open_, ", ".join(["_i int", *(f"_g{i} {kind}" for i, kind in enumerate(kinds)), "_low double", "_high double", "_left long"]))
        inside = counts.join(F.broadcast(ranges), same_group).where(
            (F.col("_low").isNull() | (F.col("_v") > F.col("_low"))) & (F.col("_high").isNull() | (F.col("_v") < F.col("_high"))))
        grid = [i / GRID for i in range(GRID + 1)]
        cuts = {r["_i"]: (r["_d"], sorted(set(r["_q"]))) for r in inside.groupBy("_i").agg(
            F.count(F.lit(1)).alias("_d"), F.percentile_approx("_v", grid, 10_000).alias("_q")).collect()}
        if len(cuts) < len(open_):
            raise RuntimeError("the counted values changed while their quantiles were sought")
        last = [i for i, (d, _) in cuts.items() if d <= LAST_VALUES]
        if last:
            upto = F.sum("_n").over(Window.partitionBy("_i").orderBy("_v"))
            hit = inside.where(F.col("_i").isin(last)).withColumn("_upto", upto).where(
                (F.col("_upto") > F.col("_left")) & (F.col("_upto") - F.col("_n") <= F.col("_left")))
            found.update({r["_i"]: r["_v"] for r in hit.select("_i", "_v").collect()})
        wide = [(i, q) for i, (d, q) in cuts.items() if d > LAST_VALUES]
        if wide:
            # Part 2k holds the values between two cuts, part 2k+1 the k-th cut itself.
            bounds = spark.createDataFrame(wide, "_i int, _cuts array<double>")
            part = F.size(F.filter("_cuts", lambda c: c < F.col("_v"))) * 2 + F.array_contains("_cuts", F.col("_v")).cast("int")
            sizes: dict[int, list[tuple[int, int]]] = {}
            for i, k, n in inside.join(F.broadcast(bounds), "_i").groupBy("_i", part.alias("_k")).agg(F.sum("_n")).collect():
                sizes.setdefault(i, []).append((k, n))
            for i, q in wide:
                target = targets[i]
                for k, n in sorted(sizes[i]):
                    if target["position"] < target["below"] + n:
                        if k % 2:
                            found[i] = q[k // 2]
                        else:
                            target["low"] = q[k // 2 - 1] if k else target["low"]
                            target["high"] = q[k // 2] if k // 2 < len(q) else target["high"]
                        break
                    target["below"] += n
    ends: dict[tuple, dict[int, float]] = {}
    for i, t in enumerate(targets):
        ends.setdefault((t["key"], t["p"], t["n"], t["at"]), {})[t["position"]] = found[i]
    rows = []
    for (key, p, n, at), values in ends.items():
        low, high = values[math.floor(at)], values[math.ceil(at)]
        rows.append((*key, p, n, low if mode == "lower" or low == high else low + (high - low) * (at - math.floor(at))))
    return spark.createDataFrame(rows, f"{keys}, p double, n long, `{value}` double")
