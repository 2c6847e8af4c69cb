"""Find credentials in documents and judge them by who else holds them.

A credential that appears under many owners is a copied example; one that a
single owner holds looks live.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the value, least characters of that value.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long mixed tokens of no known form; they count only where a single owner holds them.
GENERIC = ("generic", r"[A-Za-z0-9+/_-]{32,}", 0, 32)
MAX_LIVE_OWNERS = 1


def _pieces(text: Column, rank: int, pattern: str, group: int) -> Column:
    """The text between matches, the matches and their values, for one kind."""
    def every(g: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(g))

    return F.struct(F.lit(rank).alias("kind"), F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), every(0).alias("match"), every(group).alias("value")).alias("parts"))


def candidates(docs: DataFrame) -> DataFrame:
    """``id``, ``same``, ``repo``, ``owner``, ``kind``, ``start``, ``end`` and ``value`` of every candidate, from ``id``, ``same``, ``repo``, ``owner``, ``text``."""
    kinds = [*KINDS, GENERIC]
    some = docs.where(F.col("text").rlike("|".join(f"(?:{pattern})" for _, pattern, _, _ in kinds)))
    parts = some.select("id", "same", "repo", "owner", F.explode(F.array(
        *(_pieces(F.col("text"), rank, pattern, group) for rank, (_, pattern, group, _) in enumerate(kinds)))).alias("found"))
    matches = parts.select("id", "same", "repo", "owner", "found.kind", F.posexplode("found.parts").alias("nth", "part")).where("part.match is not null")
    once = matches.repartition("id", "same").groupBy("id", "same", "kind", "nth").agg(
        F.min("repo").alias("repo"), F.min("owner").alias("owner"), F.first("part").alias("part"))
    so_far = Window.partitionBy("id", "same", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    width = F.length("part.match")
    placed = once.withColumn("end", F.sum(F.length("part.gap") + width).over(so_far)).withColumn("start", F.col("end") - width)
    least = F.array(*(F.lit(n) for *_, n in kinds))
    value = F.col("part.value")
    mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return placed.where((F.length(value) >= least[F.col("kind")]) & ((F.col("kind") < len(KINDS)) | mixed)).select(
        "id", "same", "repo", "owner", "kind", "start", "end", value.alias("value"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo: Column | None = None, owner: Column | None = None,
    max_live_owners: int = MAX_LIVE_OWNERS,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, a count for each kind, ``spans``, ``n_live`` and ``n_copied``.

    ``spans`` is sorted by start, then kind; each has ``kind``, ``start``,
    ``end`` (characters, end exclusive), ``repos`` and ``owners`` (distinct
    holders of the value in the whole corpus) and ``live`` (held by
    ``max_live_owners`` owners at most).  Spans of the three known kinds always
    stay; generic tokens stay only if live and not part of one of those.  Null and empty texts have no
    spans.  Rows equal in id and text count once as holders.  A null
    repository or owner is one unknown holder.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    unknown = F.lit("")
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("same"), text.alias("text"),
        F.coalesce((repo if repo is not None else F.lit(None)).cast("string"), unknown).alias("repo"),
        F.coalesce((owner if owner is not None else F.lit(None)).cast("string"), unknown).alias("owner"))
    found = candidates(rows).withColumn("value", F.sha2("value", 256))
    holders = found.select("value", "repo", "owner").distinct().groupBy("value").agg(
        F.count_distinct("repo").alias("repos"), F.count_distinct("owner").alias("owners"))
    judged = found.join(holders, "value").withColumn("live", F.col("owners") <= max_live_owners).where(
        (F.col("kind") < len(KINDS)) | F.col("live"))
    # A generic token within a known credential is that credential.
    before = Window.partitionBy("id", "same").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    known_end = F.max(F.when(F.col("kind") < len(KINDS), F.col("end"))).over(before)
    judged = judged.withColumn("known_end", known_end).where((F.col("kind") < len(KINDS)) | F.col("known_end").isNull() | (F.col("known_end") < F.col("end")))
    names = F.array(*(F.lit(k[0]) for k in [*KINDS, GENERIC]))
    spans = F.array_sort(F.collect_list(F.struct("start", F.col("kind").alias("rank"), names[F.col("kind")].alias("kind"), "end", "repos", "owners", "live")))
    per_doc = judged.groupBy(F.col("id").alias("held_id"), F.col("same").alias("held_same")).agg(spans.alias("spans"))
    joined = rows.select("id", "same").join(
        per_doc, F.col("id").eqNullSafe(F.col("held_id")) & (F.col("same") == F.col("held_same")), "left")
    spans = F.coalesce("spans", F.array().cast(per_doc.schema["spans"].dataType))

    def number(field: str, value) -> Column:
        return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")

    return joined.select(
        "id", *(number("kind", k).alias(f"n_{k}") for k, *_ in [*KINDS, GENERIC]), spans.alias("spans"),
        number("live", True).alias("n_live"), number("live", False).alias("n_copied"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
