"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

from datadirs import data_dir
from triagekit.operators import features as FE
from triagekit.operators import corpus as C
from triagekit.plans import corpus_reports, evaluation_reports
from triagekit.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consolidation_aggregates_before_the_shuffle(spark):
    plan = plan_of(corpus_reports.consolidate_texts(spark, data_dir("sf0.01")))
    partial = plan.rfind("partial_")
    exchange = plan.rfind("Exchange hashpartitioning")
    assert partial > exchange > 0, plan


def test_global_top_k_is_a_bounded_take(spark):
    plan = plan_of(corpus_reports.extreme_cases(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "Exchange SinglePartition" not in plan


def test_top_k_per_level_limits_each_task(spark):
    plan = plan_of(corpus_reports.examples_per_class(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark):
    plan = formatted_plan(evaluation_reports.metrics_by_split(spark, data_dir("sf0.01")))
    assert "EqualTo(model_version,logreg-tfidf-2024.03)" in plan and "EqualTo(backend,native)" in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("probabilities" not in s and "latency_ms" not in s for s in scans)


def test_texts_are_tokenised_once_and_shuffled_once(spark):
    docs = read_table(spark, data_dir("sf0.01"), "pseudolabel_checkpoint")
    vocab = spark.createDataFrame([("patients", 0, 1.5)], "term string, term_index int, idf double")
    plan = plan_of(FE.tfidf_long(FE.analyze_terms(docs, "row_no"), vocab))
    assert plan.count("regexp_extract_all") == 1, plan
    assert len(re.findall(r"Exchange hashpartitioning\(row_no", plan)) == 1, plan


def test_counting_reports_shuffle_keys_not_texts(spark):
    plan = plan_of(corpus_reports.corpus_overlap(spark, data_dir("sf0.01")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]*)", plan)
    assert exchanges and all("medical_abstract" not in e for e in exchanges), exchanges


def test_split_sorts_and_ranks_no_table(spark):
    cleaned = C.clean_labeled(read_table(spark, data_dir("sf0.01"), "pseudolabel_checkpoint"))
    plan = plan_of(C.stratified_split(cleaned))
    assert "Window [row_number()" not in plan and "rangepartitioning" not in plan


def test_tasks_that_count_terms_get_a_bounded_number_of_documents(spark):
    docs = spark.range(4).selectExpr("id as row_no", "'chest pain' as medical_abstract")
    plan = plan_of(FE.analyze_terms(docs, "row_no", n_docs=100 * FE.DOCS_A_TASK))
    assert re.findall(r"Exchange hashpartitioning\(row_no#\d+L?, (\d+)\)", plan) == ["101"], plan
