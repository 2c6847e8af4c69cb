"""Allow and block rules for urls, applied by a sort-merge range join.

A host with its labels reversed (``com.example.www.``) puts a host and all its
subdomains into one interval of the sort order.  Urls are range-partitioned
and sorted by that key; a sweep over urls and rules keeps a stack of the rules
whose intervals are open, each nested in the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.session import ship_package

RULES_AT_ONCE = 100_000


class Rule(NamedTuple):
    """``host`` without leading dot, ``path`` as a prefix, ``verdict`` allow or block."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null and for urls without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def reversed_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def sweep(rows: Iterator[tuple[str, str]], rules: list[Rule]) -> Iterator[Rule | None]:
    """The longest fitting rule of each (key, path) in ``rows``, which are sorted by key."""
    opening = [(key, [*same]) for key, same in groupby(sorted(rules, key=lambda r: (reversed_key(r.host), r)), lambda r: reversed_key(r.host))]
    at, stack = 0, []
    for key, path in rows:
        while at < len(opening) and opening[at][0] <= key:
            while stack and not opening[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(opening[at])
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        fitting = (rule for _, same in stack for rule in same if path.startswith(rule.path))
        yield max(fitting, key=lambda r: (len(r.host) + len(r.path), r), default=None)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` (host and path as one string, or null) and ``verdict`` for every row.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's; the longest one wins.  Urls that no rule fits, null urls and urls
    without ``://`` get ``default``.  Rules are sent out in blocks of bounded
    size, and the sorted urls are swept once per block.  The sort key ends in
    path and id, so that one very frequent host is spread over partitions.
    """
    ship_package(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    rows = rows.select("*", key.alias("key"), F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    rows = rows.repartitionByRange("key", "path", "id").sortWithinPartitions("key")
    for start in range(0, max(1, len(rules)), RULES_AT_ONCE):
        rows = rows.mapInPandas(_sweeper(pages.sparkSession.sparkContext.broadcast(rules[start:start + RULES_AT_ONCE])), rows.schema)
    return rows.drop("key")


def _sweeper(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def keys():
            for batch in batches:
                held.append(batch)
                yield from zip(batch["key"], batch["path"])

        found = sweep(keys(), shared.value)
        first = next(found, ())
        while held:
            batch = held.pop()
            best = [first, *(next(found) for _ in range(len(batch) - 1))]
            longer = [rule is not None and len(rule.host + rule.path) > len(old or "") for rule, old in zip(best, batch["rule"])]
            batch["rule"] = [r.host + r.path if new else old for r, new, old in zip(best, longer, batch["rule"])]
            batch["verdict"] = [r.verdict if new else old for r, new, old in zip(best, longer, batch["verdict"])]
            yield batch
            first = next(found, ())

    return run
