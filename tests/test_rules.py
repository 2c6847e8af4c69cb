"""Triage rule, label normalisation, score parsing, cleaning and validation on small built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from triagekit.functions.levels import check_threshold, three_level
from triagekit.operators import corpus as C
from triagekit.operators import labeling as L
from triagekit.operators import traffic as TR
from triagekit.sources.tables import CHECKPOINT, TEACHER_OUTPUTS


def levels(spark, pairs, t):
    df = spark.createDataFrame(pairs, "u double, n double")
    return [r[0] for r in df.select(three_level("u", "n", t)).collect()]


@pytest.mark.parametrize("threshold", [0.51, 0.625, 0.9, 1.0])
def test_a_level_needs_its_score_to_reach_the_threshold(spark, threshold):
    """Walks both scores over the threshold, one representable number below and above included."""
    below, above = math.nextafter(threshold, 0), math.nextafter(threshold, 2)
    assert levels(spark, [(threshold, 0.0), (above, 0.0), (below, 0.0)], threshold) == ["urgente", "urgente", "atenção"]
    assert levels(spark, [(0.0, threshold), (0.0, above), (0.0, below)], threshold) == ["normal", "normal", "atenção"]


def test_a_missing_score_has_no_level(spark):
    missing = [None, float("nan")]
    assert levels(spark, [(m, 1.0) for m in missing] + [(1.0, m) for m in missing], 0.6) == [None] * 4


def test_thresholds_outside_the_upper_half_are_refused():
    assert check_threshold(math.nextafter(0.5, 1)) > 0.5
    for wrong in (0.5, 0.0, math.nextafter(1.0, 2), float("nan")):
        with pytest.raises(ValueError):
            check_threshold(wrong)


def test_request_bodies_must_be_one_json_object(spark):
    bodies = {'{"text":"x"} junk': "malformed_json", '{"text":"x"},{"text":"y"}': "malformed_json", '{"text":"x"},0': "malformed_json",
              '{"text":"x"}]': "malformed_json", '["x"]': "malformed_json", '{"a":1,"a":2,"text":"x"}': None, ' {"text":" x "} ': None, '{"text":""}': "empty_text"}
    log = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "request_id long, ts timestamp, body string")
    got = {r["request_id"]: r["reason"] for r in TR.validate_bodies(log).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_parse_scores_dirty_items(spark):
    # Teacher outputs below are made up for the test, deliberately malformed.
    nan = float("nan")
    rows = [
        ("a", "t", [{"label": "LABEL_1", "score": 0.8}, {"label": "LABEL_0", "score": 0.2}], None),
        ("b", "t", [{"label": " Urgent ", "score": 0.1}, {"label": "NON_URGENT", "score": 0.9},
                    {"label": "urgent", "score": 0.6}], None),  # urgent given twice: the last counts
        ("c", "t", [{"label": "1", "score": 0.5}, {"label": "0", "score": 0.5}], None),  # tie is urgent
        ("d", "t", [{"label": "LABEL_1", "score": nan}, {"label": "LABEL_0", "score": 0.5}], None),
        ("e", "t", [{"label": "LABEL_1", "score": 0.9}], None),
        ("f", "t", [], None),
        ("g", "t", None, None),
        ("h", "t", [{"label": "LABEL_2", "score": 0.9}, {"label": "nonurgent", "score": 0.3},
                    {"label": "label_1", "score": 0.7}], None),
        ("i", "t", [{"label": "label_1", "score": None}, {"label": "label_0", "score": 0.3}], None),
    ]
    df = spark.createDataFrame(rows, TEACHER_OUTPUTS)
    parsed, rejects = L.parse_scores(df, 0.70)
    got = {r["medical_abstract"]: r for r in parsed.collect()}
    assert set(got) == {"a", "b", "c", "h"}
    assert got["b"]["urgent_score"] == 0.6 and got["b"]["triage_level"] == "normal"
    assert got["c"]["binary_prediction"] == "urgent" and got["c"]["triage_level"] == "atenção"
    assert got["h"]["triage_level"] == "urgente" and got["h"]["confidence"] == 0.7
    reasons = {r["medical_abstract"]: r["reject_reason"] for r in rejects.collect()}
    assert reasons == {"d": "nan_score", "e": "missing_nonurgent", "f": "empty_items", "g": "null_items", "i": "null_score"}


def test_normalize_labels_keeps_spellings_apart(spark):
    rows = [("a", "t", [{"label": " LABEL_1", "score": 0.5}, {"label": "label_1", "score": 0.5},
                        {"label": "Non_Urgent", "score": 0.5}, {"label": None, "score": 0.1}], None)]
    out = {r["raw_label"]: (r["normalized"], r["n_items"])
           for r in L.normalize_teacher_labels(spark.createDataFrame(rows, TEACHER_OUTPUTS)).collect()}
    assert out == {" LABEL_1": ("urgent", 1), "label_1": ("urgent", 1), "Non_Urgent": ("non-urgent", 1), None: (None, 1)}


def checkpoint_rows(spark, rows):
    full = []
    for row_no, text, level in rows:
        full.append((row_no, text, level, 0.5, 0.5, 0.5, "urgent", 10, False, "1", "x", "train", "m", 0.7, 512))
    return spark.createDataFrame(full, CHECKPOINT)


def test_clean_keeps_first_valid_row_per_stripped_text(spark):
    df = checkpoint_rows(spark, [
        (1, "same text", "bogus"),          # invalid level never wins
        (2, "\tsame text ", "normal"),  # tab and no-break space padding
        (3, "same text", "urgente"),
        (4, "   ", "normal"),                # blank after stripping
        (5, None, "normal"),
        (6, "naïve β-blocker", "atenção"),
        (7, "other", None),
    ])
    got = {r["medical_abstract"]: (r["row_no"], r["triage_level"]) for r in C.clean_labeled(df).collect()}
    assert got == {"same text": (2, "normal"), "naïve β-blocker": (6, "atenção")}


def test_validate_table_modes(spark):
    df = checkpoint_rows(spark, [(1, "a", "normal"), (2, None, "urgente"), (3, "c", "bad"), (4, "d", None)])
    train = {r["check_name"]: r["violations"] for r in C.validate_table(df, "train").collect()}
    assert train == {"columns": 0, "rows": 0, "null_text": 1, "null_level": 1, "unknown_level": 1, "missing_class": 1}
    evaluate = {r["check_name"]: r["violations"] for r in C.validate_table(df, "evaluate").collect()}
    assert evaluate["missing_class"] == 0
    with pytest.raises(ValueError):
        C.validate_table(df, "evaluate", strict=True)
    with pytest.raises(ValueError):
        C.validate_table(df, "predict")


def test_validate_requests_reasons(spark):
    # Request bodies below are made up for the test.
    bodies = [
        (1, None), (2, "{not json"), (3, '["text"]'), (4, '{"other": "x"}'), (5, '{"text": null}'),
        (6, '{"text": 42}'), (7, '{"text": " \\u00a0\\t"}'), (8, '{"text": "  Chest pain \\u00e9  ", "extra": 1}'),
        (9, '{"text": "cut off'),
    ]
    rows = [(i, None, None, "a", None, "POST", "/predict", 200, 0.01, b, None, None) for i, b in bodies]
    rows.append((8, None, None, "a", None, "POST", "/predict", 200, 0.01, bodies[7][1], None, None))  # delivered twice
    rows.append((10, None, None, "a", None, "GET", "/health", 200, 0.01, None, None, None))
    from triagekit.sources.tables import API_REQUESTS

    out = {r["request_id"]: (r["valid"], r["reason"], r["text"])
           for r in TR.validate_requests(spark.createDataFrame(rows, API_REQUESTS)).collect()}
    assert out == {
        1: (False, "missing_body", None), 2: (False, "malformed_json", None), 3: (False, "malformed_json", None),
        4: (False, "missing_text", None), 5: (False, "missing_text", None), 6: (False, "not_a_string", None),
        7: (False, "empty_text", None), 8: (True, None, "Chest pain é"), 9: (False, "malformed_json", None),
    }


def test_word_and_char_counts(spark):
    from triagekit.functions.text import char_count, word_count

    df = spark.createDataFrame([("naïve 95% β-blocker",), (None,), ("",)], "t string")
    got = [(r[0], r[1]) for r in df.select(word_count("t"), char_count("t")).collect()]
    assert got == [(4, 19), (0, 0), (0, 0)]
    assert not math.isnan(0.0)


def test_checkpoint_settings_with_a_text_in_most_rows(spark):
    from triagekit.operators.review import checkpoint_settings

    rows = [("often", "a", 0.7, 512)] * 200 + [("often", "b", 0.7, 512)] * 100 + [(f"t{i}", "ab"[i % 2], 0.7, 512) for i in range(9)]
    rows += [("t1", "b", 0.8, 512), ("t2", "a", 0.7, 512), (None, "a", 0.7, 512)]
    df = spark.createDataFrame(rows, "medical_abstract string, pseudolabel_model string, pseudolabel_threshold double, max_length int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in checkpoint_settings(df).collect()}
    want = {}
    for setting in {r[1:] for r in rows}:
        held = [r[0] for r in rows if r[1:] == setting and r[0] is not None]
        elsewhere = {r[0] for r in rows if r[1:] != setting}
        want[setting] = (len(held), len({*held}), len({*held} & elsewhere))
    assert got == want
