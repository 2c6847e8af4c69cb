"""Operators on document texts, against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from triagekit.llm import decontaminate, line_dedup, secret_scan, simhash, toxicity
from triagekit.llm.components import smallest_reachable
from triagekit.llm.wordbytes import fold

SCHEMA = "doc_id long, text string, id string, hi string, spans string"


def documents(spark, texts):
    """Rows with the given texts, and columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA)


def test_repeated_passages_match_brute_force(spark, rng, sentence):
    lines = [sentence(3) for _ in range(12)] + ["", " "]
    texts = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.5 else sentence(6) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    shared = "\n".join(lines[:5])
    texts += [(i, f"{sentence(7)}\n{shared}\n{sentence(7)}") for i in range(60, 90)]
    texts += [(90, None), (91, ""), (92, " \n \n "), (93, "one line"), (94, "one line"), (94, "one line"), (None, shared), (95, "a\nb\nc\na\nb\nc\nd")]
    first, want = {}, {}
    for i, text in sorted(texts, key=lambda x: (x[0] is None, x[0] or 0)):
        if not text or text.isspace():
            want[i] = text
            continue
        rows = text.split("\n")
        width, covered = min(3, len(rows)), set()
        for k in range(len(rows) - width + 1):
            window = tuple(rows[k:k + width])
            if "".join(window).strip() and first.setdefault(window, (i, k)) != (i, k):
                covered |= set(range(k, k + 3))
        want[i] = "\n".join(r for k, r in enumerate(rows) if k not in covered)
    got = line_dedup.remove_repeated_passages(documents(spark, texts)).select("row.doc_id", "text", "row.hi").collect()
    assert len(got) == len(texts) and {r.hi for r in got} == {"y"}
    assert {r.doc_id: r.text for r in got} == want
    assert want[95] == "a\nb\nc\nd" and want[94] == ""


def test_long_passages_within_lines_are_removed(spark, rng):
    def fresh(n):
        return " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))

    # Made-up words: a passage as a line of its own, inside lines, wrapped otherwise, and twice in one text.
    passage, own = fresh(57), [fresh(20) for _ in range(12)]
    wrapped = "\n".join([" ".join(passage.split()[:30]), " ".join(passage.split()[30:])])
    texts = [(0, f"{own[0]}\n{passage}"), (1, f"{own[1]}\n{passage}\n{own[2]}"), (2, passage), (3, f"{own[3]} {passage} {own[4]}"), (4, f"{own[5]}\n{wrapped}"),
             (5, own[6]), (None, f"{passage}\n{own[7]}"), (None, f"{own[8]}\n{own[9]} {own[10]} {own[11]}"), (6, "\n".join([twice := fresh(60), own[7][::-1], twice]))]
    got = {(r.doc_id, r.before): r for r in line_dedup.remove_repeated_passages(documents(spark, texts)).select(
        "row.doc_id", F.col("row.text").alias("before"), "text", "n_lines", "n_removed").collect()}
    left = [got[t].text for t in texts]
    assert left[0] == texts[0][1] and left[1] == f"{own[1]}\n{own[2]}" and left[2] == "" and left[5] == own[6]
    assert left[3].startswith(own[3]) and left[3].endswith(own[4]) and len(left[3].split()) <= 40 + 2 * (line_dedup.CHOICE_WORDS - 1)
    assert left[4].startswith(own[5]) and len(left[4].split()) <= 20 + line_dedup.CHOICE_WORDS - 1
    assert left[6] == own[7] and left[7] == texts[7][1] and left[8] == f"{twice}\n{own[7][::-1]}"
    assert (got[texts[1]].n_lines, got[texts[1]].n_removed) == (3, 1)


def test_halves_of_a_digest_are_independent():
    a, b = (line_dedup._MIX[:, i].astype(object) for i in (0, 1))
    for i in range(line_dedup.RUN_WORDS):
        for j in range(i):
            # Changes of words i and j that leave the first half as it is change the second, but for a few bits.
            left = int(a[i] * b[j] - a[j] * b[i]) % (1 << 64)
            assert left and left & -left <= 1 << 12


def test_passages_of_rows_without_an_id(spark, sentence):
    shared, own = "\n".join(sentence(8) for _ in range(4)), sentence(9)
    texts = [(None, f"{shared}\n{own}"), (None, shared), (None, f"{own} x\n{shared}"), (None, own), (None, own)]
    got = [r.text for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()]
    assert sum(shared in text for text in got) == 1 and got.count(own) >= 2


def test_no_fifty_words_in_a_row_occur_twice(spark, rng, sentence):
    # Made-up passages of 50 words, put at random places of random texts.
    passages = [" ".join(rng.choice(["a", "bb", "Öl", f"w{i}", f"x{rng.random()}"]) for _ in range(50)) for i in range(8)]
    texts = [(i, "".join(f"{sentence(rng.randint(1, 30))}{rng.choice(' \n')}{rng.choice(passages)}{rng.choice(' \n')}" for _ in range(3))) for i in range(60)]
    got = line_dedup.remove_repeated_passages(documents(spark, texts)).select("row.doc_id", "text").collect()
    held = Counter(p for r in got for p in passages for _ in range(" ".join(r.text.split()).count(p)))
    assert held == Counter({p: 1 for p in passages})


def expected_spans(text):
    patterns = {
        "assign": (r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 20), "hex": (r"[0-9a-f]+", 0, 0, 24)}
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, flags, group, least)) in enumerate(patterns.items())
             for m in re.compile(pattern, flags).finditer(text or "") if len(m[group]) >= least]
    return [x[2] for x in sorted(found)]


# Credentials below are made up for the tests.
SECRETS = [
    'é🙂 password = "b7db7aa4a5fcc78305" and token: abc token=abcdef', "API_KEY='0123456789abcdef0123456789abcdef' Apikey:::x secret: token: abcdefg",
    "AKIA" + "A1" * 9 + " AKIASHORT AKIAAKIA" + "B" * 12, "", None, "0a" * 40 + "g" + "ff" * 12, "x = tokenpassword: 'aaaaaaaa' tail",
    "key Zx9" + "aB3" * 12 + " end", "key Zx9" + "aB3" * 12 + " end", "own Qy7" + "cD5" * 12 + " end", "token=1234567\n" * 300]


def test_secrets_match_brute_force_and_ownership(spark):
    rows = [(i, t, f"repo{i}", f"owner{i}") for i, t in enumerate(SECRETS)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")
    got = secret_scan.find_secrets(docs, repo=F.col("repo"), owner=F.col("owner")).select(
        "*", secret_scan.span_list(F.col("spans")).alias("listed")).collect()
    assert len(got) == len(rows)
    for r in got:
        listed = [s for s in r.listed.split(",") if s]
        assert [s for s in listed if not s.startswith("generic")] == expected_spans(SECRETS[r.id])
        assert r.n_live + r.n_copied == len(listed)
    generic = {r.id: r.n_generic for r in got}
    assert generic[7] == generic[8] == 0 and generic[9] == 1


def test_one_credential_counts_once(spark):
    # Made-up credentials: one that also looks like a generic token, and a generic token beside a known one.
    inside, beside = f'password = "{"aB3" * 14}"', f"token=abcdefg {'xY7' * 14}"
    docs = spark.createDataFrame([(1, inside), (2, beside)], "doc_id long, text string")
    got = {r.id: r for r in secret_scan.find_secrets(docs).collect()}
    assert [(got[i].n_assign, got[i].n_generic, got[i].n_live) for i in (1, 2)] == [(1, 0, 1), (1, 1, 2)]


def test_secrets_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, rng, sentence):
    texts = ["", None, " \t ", "one", "ONE", "A b", "É É É É"] + [sentence(300) for _ in range(12)]
    for base in texts[7:12]:
        words = base.split()
        for _ in range(12):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = [*enumerate(texts), (3, "one")]
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    want = Counter((i, p, least[g]) for (i, _), p, g in zip(rows, prints, group))
    got = Counter((r.id, r.print % 2**64, r.component) for r in simhash.near_duplicates(documents(spark, rows)).collect())
    assert got == want and len(least) < len(set(prints))


def test_anchor_covering_finds_every_close_pair(spark, rng):
    base = [rng.getrandbits(64) for _ in range(40)]
    values = {*base, *(b ^ 1 << i ^ 1 << j for b in base[:20] for i, j in combinations(rng.sample(range(64), 6), 2)), 0, 3, 7, 2**64 - 1}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    want = {(max(a, b), min(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2}
    got = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), 2).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(60)] + [(100 + i, 100) for i in range(1, 80)] + [(5, 4)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 180)}}


def plain_contamination(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for window in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
            at = [i for i in range(len(doc) - len(window) + 1) if tuple(doc[i:i + len(window)]) == window]
            hit.update(k for i in at for k in range(i, i + len(window)))
            found |= {str(item)} if at and item is not None else set()
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("parts", [1, 9])
def test_contamination_matches_brute_force(spark, rng, sentence, parts):
    items = [(i, sentence(rng.choice([1, 2, 5, 9, 10, 11, 25]))) for i in range(4, 30)]
    items = [x for x in items if len(x[1]) > 3] + [(1, None), (2, "..."), (3, "a-a"), (29, "Grüße, an ALLE; von uns"), (None, "only a passage without any name"), (10, "x1 x1 x1 x1")]
    texts = [sentence(rng.randint(1, 200)) for _ in range(60)] + [None, "", "!!", "a", "A A", "grüße an alle von uns", "z" * 5000, "Only a passage, without any name!"]
    texts += [f"{sentence(3)}, {i[1]}\x00 {sentence(4)}" for i in items if i[1]]
    rows = [*enumerate(texts), (0, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string").repartition(parts)
    found = decontaminate.contamination(documents(spark, rows), benchmark)
    got = found.select("row.doc_id", "hits.n_words", decontaminate.hit_words(F.col("hits.spans")).alias("n"), "hits.items").collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in got} == {i: plain_contamination(t, items) for i, t in rows}


def test_full_search_tables_find_the_same(spark, rng, monkeypatch):
    """With tables far too small for the windows, more places are compared and the hits stay."""
    words = [f"{rng.choice('abc') * rng.randint(1, 9)}{i}" for i in range(40)]
    items = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 12, 30, 60)]
    texts = [" ".join(rng.choice(words) for _ in range(50)) + " " + item + " é" for item in items]
    found = []
    for bits in (20, 4):
        monkeypatch.setattr(decontaminate, "SLOT_BITS", bits)
        monkeypatch.setattr(decontaminate, "PAIR_BITS", bits)
        tables = decontaminate.SearchTables()
        windows = set().union(*map(decontaminate.item_windows, items))
        tables.add(sorted(windows))
        places = [[*zip(*lists)] for lists in tables.search([t.encode() for t in texts])]
        found.append([sorted(p for p in every if p[2] in windows) for every in places])
    assert found[0] == found[1] and all(len(every) >= n for every, n in zip(found[0], (1, 3, 21, 51)))


def test_contamination_without_benchmark(spark):
    found = decontaminate.contamination(documents(spark, [(1, "a b"), (2, None)]), spark.createDataFrame([], "item_id long, text string"))
    assert sorted((r.row.doc_id, r.hits.n_words, r.hits.spans) for r in found.collect()) == [(1, 2, []), (2, 0, [])]


def test_word_hashes_depend_on_the_word_alone():
    one, two = fold([b"Rot bar", b"", b"x1"]), fold([b"zz bar. x1 ROT"])
    assert one.counts().tolist() == [2, 0, 1]
    a, b = one.hashes(), two.hashes()
    assert (a[0], a[1], a[2]) == (b[3], b[1], b[2]) and len({*b}) == 4


def test_toxicity_on_held_out_rows(spark, rng, sentence):
    # Made-up texts; "grumblefish" plays the insult.
    rows = []
    for i in range(900):
        words = sentence(60).split()
        if i % 5 == 0:
            words[rng.randrange(60)] = "grumblefish"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(900, None, 0), (901, "", 0), (902, "bar", None), (902, "bar", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id % 3 <> 0"))
    assert len(model) < 2000
    got = docs.withColumn("score", toxicity.score_column(spark, model, F.col("text"))).toPandas()
    test = got[(got.doc_id % 3 == 0) & (got.doc_id < 900)]
    assert ((test.score >= 0.5) == (test.toxic == 1)).mean() > 0.98
    assert got.score.between(0, 1).all() and len(got) == len(rows)


def test_toxicity_without_labels(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity.score_column(spark, model, F.col("text"))).collect()] == [0.5, 0.5]
