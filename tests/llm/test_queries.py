"""The registered corpus queries against plain Python, on a folder of tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from test_documents import expected_spans, plain_fingerprint
from test_other_tables import plain_verdict

from triagekit.llm import queries


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_document_secrets(spark, odd, texts):
    got = queries.document_secrets(spark, odd).collect()
    want = []
    for i, text in texts:
        spans = expected_spans(text)
        kinds = Counter(s.split(":")[0] for s in spans)
        want.append((i, kinds["assign"], kinds["access"], kinds["hex"], sha(spans)))
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got) == Counter(want)


def test_benchmark_hits(spark, odd, texts):
    items = [(str(r.item_id) if r.item_id is not None else None, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    got = queries.benchmark_hits(spark, odd).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    holders = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else ():
            holders.setdefault(tuple(w[k:k + 10]), set()).update({item} - {None})
    want = []
    for i, text in texts:
        doc, covered, found = words(text), set(), set()
        for width in {len(window) for window in holders}:
            for at in range(len(doc) - width + 1):
                if (window := tuple(doc[at:at + width])) in holders:
                    covered.update(range(at, at + width))
                    found |= holders[window]
        want.append((i, len(doc), len(covered), len(found), sha(sorted(found)), bool(covered)))
    assert Counter(map(tuple, got)) == Counter(want)


def test_near_duplicate_groups(spark, odd, texts):
    got = queries.near_duplicate_groups(spark, odd).collect()
    prints = {text: plain_fingerprint(text) for _, text in texts}
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{prints[text]:016x}") for i, text in texts)
    values = sorted(set(prints.values()))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                root[find(b)] = find(a)
    least = {}
    for i, text in texts:
        if i is not None:
            least[find(prints[text])] = min(i, least.get(find(prints[text]), i))
    component = {f"{v:016x}": least.get(find(v)) for v in values}
    assert all(r.component_id == component[r.fingerprint] for r in got)


def test_url_verdicts(spark, odd):
    pages = [(r.page_id, r.url) for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()]
    got = queries.url_verdicts(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, got)) == Counter((i, *plain_verdict(url, queries.URL_RULES)) for i, url in pages)


def test_archived_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    first = {}
    for r in pages:
        if r.page_id is not None:
            first[r.html or ""] = min(r.page_id, first.get(r.html or "", r.page_id))
    want = Counter()
    for r in pages:
        least = first.get(r.html or "")
        revisit = least is not None and r.page_id != least
        want[r.page_id, len((r.html or "").encode()), "revisit" if revisit else "response", least if revisit else None] += 1
    got = queries.archived_pages(spark, odd).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == want


def test_nearest_vectors(spark, odd):
    rows = {}
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        if r.vec_id is not None and r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding) and any(r.embedding):
            rows[r.vec_id] = min(r.embedding, rows.get(r.vec_id, r.embedding))
    ids, x = np.array(sorted(rows)), np.array([rows[i] for i in sorted(rows)], dtype=float)
    got = {}
    for r in queries.nearest_vectors(spark, odd).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in rows if i % 100 == 0}
    for q, found in got.items():
        distances = np.sqrt(((x - np.array(rows[q], dtype=float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if ids[i] != q][:10]
        assert [(r, i) for r, i, _ in sorted(found)] == [(r, ids[i]) for r, i in enumerate(order, 1)]
        assert [s for *_, s in sorted(found)] == pytest.approx(distances[order].tolist(), rel=1e-12)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_scored_documents(spark, odd, texts, query):
    got = query(spark, odd).collect()
    assert Counter((r.doc_id, r.held_out) for r in got) == Counter((i, held_out(i)) for i, _ in texts)
    assert all(0 <= r.score <= 1 for r in got)
    if "predicted" in got[0].asDict():
        assert all(r.predicted == int(r.score >= 0.5) for r in got)


EMPTY = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int", "benchmark": "item_id string, text string"}


def test_every_query_and_the_pipeline_accept_empty_tables(spark, tmp_path):
    import corpus_pipeline

    for name, schema in EMPTY.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    every = [f for name, f in vars(queries).items() if getattr(f, "__module__", "") == queries.__name__ and name not in ("held_out", "vocabulary")]
    assert len(every) == 12
    for query in [*every, corpus_pipeline.run]:
        assert query(spark, str(tmp_path)).collect() == [], query.__name__


def test_every_document_query_accepts_a_very_long_text(spark, rng, tmp_path):
    """One text of some megabytes, one that is a single word, and a short one."""
    import corpus_pipeline

    words = [f"w{i}" for i in range(5000)]
    rows = [(1, " ".join(rng.choice(words) for _ in range(600_000)), "en", "s", 1), (2, "x" * 100_000, "en", "s", 1), (3, "a short text", "en", "s", 1)]
    for name, schema in EMPTY.items():
        spark.createDataFrame(rows if name == "documents" else [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.deduplicated_passages, queries.document_secrets, queries.toxicity_scores, queries.piece_ids, queries.near_duplicate_groups,
                  queries.benchmark_hits, queries.document_languages, corpus_pipeline.run):
        assert sorted(r.doc_id for r in query(spark, str(tmp_path)).select("doc_id").collect()) == [1, 2, 3], query.__name__


# Calls with broken arguments or schemas, made up for the test, and what is wrong with each.
BROKEN = [
    ('{"q": 1e999}', "{}", "arguments hold a number that is too large"), ('{"q": "\\ud83d"}', "{}", "arguments hold half a character"),
    ("[" * 100_000, "{}", "arguments are nested too deeply"), ("{}", '{"type": "text"}', 'broken schema: unknown type "text"'),
    ("{}", '{"properties": {"q": [1]}}', "broken schema.q: neither an object nor true or false"), ("{}", "{", "broken schema: not JSON"),
    ("{}", '{"required": [1]}', "broken schema: required holds something other than names"), ("{}", '{"minimum": "1"}', 'broken schema: minimum can\'t be "1"'),
    ('{"q": 5}', '{"properties": {"q": true}}', None), ('{"q": 5}', '{"properties": {"q": false}}', "arguments.q: not allowed"), ("{}", "true", None)]


def test_broken_tool_calls_are_told_apart(spark):
    from triagekit.llm import tool_calls

    calls = [(1, str(i), i, str(i), arguments, None) for i, (arguments, *_) in enumerate(BROKEN)]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, parent_id string"),
        spark.createDataFrame([(1, str(i), "done") for i in range(len(BROKEN))], "conv_id long, call_id string, content string"),
        spark.createDataFrame([(str(i), schema) for i, (_, schema, _) in enumerate(BROKEN)], "name string, schema string")).collect()
    assert {int(r.call_id): r.problem for r in got} == {i: problem for i, (*_, problem) in enumerate(BROKEN)}
    assert all(json.loads(r.messages)[1]["content"] == "done" for r in got)


def test_no_tool_calls(spark):
    from triagekit.llm import tool_calls

    got = tool_calls.link_tool_calls(
        spark.createDataFrame([], "conv_id long, call_id string, turn long, name string, arguments string, parent_id string"),
        spark.createDataFrame([], "conv_id long, call_id string, content string"), spark.createDataFrame([], "name string, schema string"))
    assert got.collect() == []
