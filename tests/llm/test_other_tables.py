"""Urls, vectors, archives, pieces, tool calls and the whole pipeline, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import zipfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from triagekit.llm import neighbours, pieces, tool_calls, url_rules, warc_zip


def plain_verdict(url, rules):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].partition("?")[0].partition("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_url_rules_match_brute_force(spark, rng, monkeypatch):
    names = ["net", "example", "org", "a", "b-c", "com"]
    rules = {(h, p): url_rules.Rule(h, p, rng.choice(["allow", "block"])) for h, p in (
        (".".join(rng.choice(names) for _ in range(rng.randint(1, 3))), rng.choice(["/", "/en/", "/en/x", ""])) for _ in range(40))}
    rules = [*{len(h + p) * 100 + hash((h, p)) % 1: r for (h, p), r in rules.items()}.values()] + [url_rules.Rule("net", "/", "block")]
    urls = [f"http://{'.'.join(rng.choice(names) for _ in range(rng.randint(1, 4)))}{rng.choice(['', '/', '/en/x?q=/en/', '/en/#a', '?x', '/EN/'])}" for _ in range(400)]
    urls += [None, "", "no scheme/en/", "x://", "HTTP://EXAMPLE.NET/en/", "a://b://net/", "http://xnet/", "http://net./", "http://ÉX.net/\n/en"] + ["http://hot.net/"] * 300
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)] + [(None, urls[0], "k")], "page_id long, url string, key string")
    want = {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    for block in (100_000, 3):
        monkeypatch.setattr(url_rules, "RULES_AT_ONCE", block)
        got = url_rules.judge_urls(pages, rules).collect()
        assert len(got) == len(urls) + 1
        assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in got if r.id is not None} == want


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    made = np.random.default_rng(3)
    vectors = made.normal(size=(900, 16)).astype(np.float32)
    vectors[300:600] = vectors[0]
    vectors[700] = vectors[701] * 1e-3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, []), (920, [0.0] * 16), (930, [float("nan")] * 16), (940, [None] + [1.0] * 15), (950, [float("inf")] * 16), (None, [1.0] * 16), (20, rows[20][1]), (960, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, id int")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect()
    wide = vectors.astype(np.float64)
    want = set()
    for q in range(0, 900, 10):
        distances = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(900), distances)) if i != q][:10]
        want |= {(q, rank, int(i), float(distances[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_tile_gives_the_same_in_strips(monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(150, 8))
    rows = pd.DataFrame({"id": range(150), "vec": [*vectors]})
    whole = neighbours.nearest_in_tile(rows[:70], rows, 5)
    monkeypatch.setattr(neighbours, "STRIP", 16)
    assert neighbours.nearest_in_tile(rows[:70], rows, 5).values.tolist() == whole.values.tolist()
    assert len(whole) == 350


def test_archives_round_trip(spark):
    htmls = ["<p>é</p>", "same", "same", None, "", "x" * 300_000, "same", "a\r\n\r\nb"]
    rows = [(i + 5, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(htmls)] + [(None, None, "same"), (None, None, "alone"), (6, "http://again", "same")]
    packages = warc_zip.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = warc_zip.read_packages(packages).collect()
    first = {}
    for i, _, html in sorted((r for r in rows if r[0] is not None)):
        first.setdefault(html or "", i)
    assert len(got) == len(rows)
    want = []
    for i, _, html in rows:
        raw, least = (html or "").encode(), first.get(html or "")
        revisit = least is not None and i != least
        want.append((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if revisit else "response",
                     least if revisit else None, None if revisit else raw))
    key = repr
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got), key=key) == sorted(want, key=key)
    path = packages.first().path.replace("file:", "", 1)
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read(warc_zip.ARCHIVE)).startswith(b"WARC/1.1\r\n")


def test_archives_keep_large_ids(spark):
    top = (1 << 53) + 1
    rows = [(top, "u", "same"), (top + 2, "u", "same"), (None, "u", "same"), ((1 << 62) + 1, "u", "other")]
    got = warc_zip.read_packages(warc_zip.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    assert sorted(((r.page_id, r.refers_to) for r in got), key=repr) == sorted([(top, None), (top + 2, top), (None, top), ((1 << 62) + 1, None)], key=repr)


def test_archives_of_an_empty_table(spark):
    packages = warc_zip.write_packages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc_zip.read_packages(packages).count() == 0


def test_zip64_directories_are_read(tmp_path):
    far = tmp_path / "far.zip"
    with open(far, "wb") as out:
        out.truncate((1 << 32) + 100)  # a hole, so the members lie beyond 32-bit offsets
    with zipfile.ZipFile(far, "a", zipfile.ZIP_STORED) as package:
        package.writestr("one", b"first")
        package.writestr("two", b"second")
    many = tmp_path / "many.zip"
    with zipfile.ZipFile(many, "w") as package:
        for i in range(66_000):
            package.writestr(zipfile.ZipInfo(str(i)), b"")
        package.writestr(zipfile.ZipInfo("last"), b"data")
    for path, name, data in ((far, "two", b"second"), (many, "last", b"data")):
        with pyarrow.fs.LocalFileSystem().open_input_file(str(path)) as file:
            offset, size = warc_zip.stored_members(file)[name]
            file.seek(warc_zip.member_start(file, offset))
            assert file.read(size) == data


def test_long_batches_are_encoded_in_parts():
    words = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = pa.array(["one text of many words " * 20_000, "another text " * 40_000, None, "the end " * 70_000])
    encoder, decoded = pieces.Encoder(words), pa.array(words.decoded, pa.binary())
    parts = list(pieces.encode_batch(encoder, decoded, texts))
    assert [len(part) for part in parts] == [3, 1]
    assert pa.concat_arrays(parts).equals(pieces.encode_part(encoder, decoded, texts))


def test_pieces_equal_the_library(spark, rng):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, words = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_pieces(path)
    known = [p.replace("▁", " ") for p in words.pieces]
    texts = ["", None, " ", " " * 40, "a" * 3000, "x" + " " * 21 + "y\n\n\tz", "日本語 🙂 ①", "▁a ▁", "\x00", "Hello  world", "////////////////>"]
    texts += ["".join(rng.choice(known) for _ in range(rng.randint(1, 12))) for _ in range(500)]
    texts += ["".join(rng.choice("abcdefgh eiou. ,nst") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    encoded = docs.withColumn("coded", pieces.encode_column(spark, words, F.col("text"))).select("text", "coded.*")
    got = encoded.withColumn("back", pieces.decode_column(spark, words, F.col("ids"))).collect()
    for r in got:
        assert r.ids == (None if r.text is None else library.encode(r.text))
        assert r.exact == ("▁" not in (r.text or ""))
        assert r.back == (None if r.text is None else r.text.replace("▁", " "))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string", "enum": ["a", "é"]}, "n": {"type": ["integer", "null"], "maximum": 3}}, "additionalProperties": False}
    chain = [(2, f"c{i}", 50 - i, "find", '{"q":"a"}', f"c{i - 1}" if i else None) for i in range(40)]
    calls = [
        (1, "a", 0, "find", '{"n": 2, "q": "é"}', None), (1, "b", 1, "find", '{"q": "z"}', "a"), (1, "c", 2, "find", "{", "b"), (1, "d", 3, "other", "{}", "gone"),
        (1, "e", 4, "find", '{"q":"a"}', "f"), (1, "f", 5, "find", '{"q":"a"}', "e"), (1, "g", 6, "find", '{"q":"a","x":1}', None), (1, "h", 7, "find", '{"q":"a","n":NaN}', None),
        (1, "i", 8, "find", '{"q":"a"}', None), (1, "i", 8, "find", '{"q":"a"}', None), (1, None, 9, None, None, None), *chain]
    results = [(1, "a", "done"), (1, "a", "again"), (1, "orphan", "?"), (1, "f", ""), (2, "c0", None)]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, parent_id string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("find", json.dumps(schema))], "name string, schema string")).collect()
    by = {(r.conv_id, r.call_id): r for r in got if r.number == 0}
    assert len(by) == 51 and len(got) == 53
    assert {(r.call_id, r.problem, json.loads(r.messages)[-1].get("content")) for r in got if r.number} == {("a", "no call", "done"), ("i", "no result", None)}
    assert {k[1]: v.problem for k, v in by.items() if k[0] == 1} == {
        "a": None, "b": "arguments.q: not one of the allowed values", "c": "arguments aren't JSON", "d": "unknown tool", "e": "cycle", "f": "cycle",
        "g": "arguments: unknown x", "h": "arguments aren't JSON", "i": "no result", "orphan": "no call", None: "no identifier"}
    assert [by[2, f"c{i}"].step for i in range(40)] == [*range(40)]
    assert by[1, "a"].messages == ('[{"role":"assistant","tool_calls":[{"function":{"arguments":{"n":2,"q":"é"},"name":"find"},"id":"a","type":"function"}]},'
                                   '{"content":"again","role":"tool","tool_call_id":"a"}]')
    assert by[1, "a"].n_results == 2 and by[1, "i"].n_calls == 2 and by[1, "c"].step == 2


def test_every_call_and_result_is_returned(spark):
    # Made-up calls: "x" is used twice, and some rows lack a conversation or an identifier.
    calls = [(1, "x", 1, "f", '"one"', None), (1, "x", 3, "f", '"two"', "x"), (None, "x", 1, "f", '"three"', None), (None, "x", 1, "f", '"four"', None), (1, None, 5, "f", '"five"', None)]
    results = [(1, "x", 2, "z first"), (1, "x", 4, "a second"), (1, "x", 6, "third"), (None, "x", 2, "fourth"), (None, "x", 2, "fifth"), (2, None, None, "sixth")]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, parent_id string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("f", "{}")], "name string, schema string")).collect()
    rows = []
    for r in got:
        call, *answer = json.loads(r.messages)
        rows.append((r.conv_id, r.call_id, r.step, call["tool_calls"][0]["function"]["arguments"], answer[0]["content"] if answer else None, r.problem))
    assert sorted(rows, key=str) == sorted([
        (1, "x", 0, "one", "z first", None), (1, "x", 1, "two", "a second", None), (1, "x", None, None, "third", "no call"),
        *((None, "x", None, a, None, "no identifier") for a in ("three", "four")), (1, None, None, "five", None, "no identifier"),
        *((None, "x", None, None, c, "no identifier") for c in ("fourth", "fifth")), (2, None, None, None, "sixth", "no identifier")], key=str)


def test_pipeline_stages_keep_clean_documents(spark, sentence, tmp_path):
    import corpus_pipeline

    # Made-up texts; "grumblefish" plays the insult.
    passage = sentence(30)
    rows = [(i, "\n".join(sentence(12) for _ in range(6)), "en", "s", 1) for i in range(200)]
    toxic = [(200 + i, sentence(20) + " grumblefish " + sentence(20), "en", "s", 1) for i in range(60)]
    extra = [(300, rows[7][1], "en", "s", 1), (301, f"{sentence(40)} {passage} {sentence(40)}", "en", "s", 1), (302, None, None, None, None), (303, "", "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + toxic + extra, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] >= 200)) for r in rows + toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids"]
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == [*range(200), 302]


def test_one_row_of_each_near_duplicate_group_stays(spark, rng):
    import corpus_pipeline

    # Made-up texts: a row given twice, copies without any id, and a text of its own.
    a, b, c = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(40)) for _ in range(3))
    docs = spark.createDataFrame([(1, a, "x"), (1, a, "x"), (2, a, "x"), (None, a, "x"), (None, b, "y"), (None, b, "x"), (None, b, "x"), (3, c, "x")], "doc_id long, text string, kept string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a, "x"), (None, b, "x"), (3, c, "x")], key=str)


def test_encoding_keeps_columns_of_the_same_name(spark):
    import corpus_pipeline

    got = corpus_pipeline.encode(spark, spark.createDataFrame([("a text", "own")], "text string, Piece_ids string"), "").first()
    assert got["Piece_ids"] == "own" and len(got["piece_ids_"]) > 0
