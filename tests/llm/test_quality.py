import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from closeline.crosscheck import load_query
from closeline.llm import quality, queries
from closeline.llm.decision_lists import Condition, Rule, first_match, fit_rules
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.llm.sample_tables import connect_duckdb_documents

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab  \n\n\r\t#|é🙂 ", k=length)) for length in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "la " * 50_000,
        f"{generate_text(1, 100_000)} {generate_text(1, 10)}",
    ]
    rows = [*assign_doc_ids(texts), (900, "a\na"), (900, "a\na"), (None, "no id")]
    result_df = quality.apply_quality_rules(
        with_clashing_columns(create_documents_df(spark, rows)), []
    )
    expected = [
        (doc_id, *compute_reference_counts(text or ""), "extra")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", *COUNT_COLUMNS, "words").collect()
    ) == to_sorted_tuples(expected)


def test_base_rules_reject_only_beyond_thresholds(spark):
    def generate_text_with_repeats(n_filler_words: int) -> str:
        return f"{generate_text(1, 15)} {generate_text(2, n_filler_words)} {generate_text(1, 15)}"

    texts = [
        None,
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text_with_repeats(30),
        generate_text_with_repeats(29),
    ]
    result_rows = quality.apply_quality_rules(
        create_documents_df(spark, assign_doc_ids(texts)), []
    ).collect()
    assert (
        [row.kept for row in result_rows]
        == [not row.base_failed for row in result_rows]
        == [False, False, True, True, False]
    )


def test_fit_rules_recovers_two_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = fit_rules(features, true_labels ^ (rng.random(6000) < 0.03), min_support=20)
    assert {
        frozenset(condition.feature for condition in rule.conditions) for rule in rules
    } == {
        frozenset("ab"),
        frozenset("c"),
    }
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.995


def test_fit_rules_returns_no_rules_for_constant_features():
    assert fit_rules({"a": np.ones(10)}, np.arange(10) < 5) == []


def test_fit_rules_breaks_ties_by_feature_order_then_direction():
    values = np.repeat([0.0, 1.0, 2.0], 6)
    labels = np.repeat([True, False, True], 6)
    rules = fit_rules({"b": values, "a": values}, labels)
    assert rules == [
        Rule((Condition("b", True, 1.5),)),
        Rule((Condition("b", False, 0.5),)),
    ]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 1), Condition("id", False, 2))),
        Rule((Condition("id", True, 0),)),
    ]
    matches = spark.range(4).select(first_match(rules, {"id": F.col("id")})).collect()
    assert [row[0] for row in matches] == [
        None,
        "id > 0",
        "id > 1 AND id <= 2",
        "id > 0",
    ]


def test_rules_learned_from_bounded_sample_generalize_to_unlabelled_documents(spark):
    # Inject symbols into every third text to make it low quality.
    rows = [
        (n, generate_text(n, 60).replace(" ", " " if n % 3 else "$$ "))
        for n in range(120)
    ]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [*rows, (200, None), (None, "no id")])
    )
    label_rows = [
        *((n, int(n % 3 > 0)) for n in range(60)),
        (0, 1),
        (1, None),
        (None, 0),
        (200, 1),
    ]
    rules = quality.learn_rules(
        documents_df, create_labels_df(spark, label_rows), max_rows=40
    )
    assert [
        row.doc_id
        for row in quality.apply_quality_rules(documents_df, rules).collect()
        if row.kept
    ] == [n for n in range(120) if n % 3]


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert (
        quality.learn_rules(
            create_documents_df(spark, [(1, generate_text(1, 60))]),
            create_labels_df(spark, []),
        )
        == []
    )
    assert (
        quality.apply_quality_rules(create_documents_df(spark, []), []).collect() == []
    )


def test_report_matches_sql_without_python_udfs_or_shuffles(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    report_df = queries.quality_verdicts(spark, dataset_dir)
    expected = (
        connect_duckdb_documents(dataset_dir)
        .sql(load_query("text_statistics"))
        .fetchall()
    )
    assert_same_rows(report_df.drop("kept", "rejected_by").collect(), expected)
    plan = get_physical_plan(report_df)
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("xxhash64(") == 1


def test_learned_rules_predict_held_out_labels(spark, data_dir):
    documents_df, labels_df = (
        queries.table(spark, f"{data_dir}/sf0.01", name)
        for name in ("documents", "labels")
    )
    predictions_df = quality.apply_quality_rules(
        documents_df,
        quality.learn_rules(documents_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out = [
        row
        for row in predictions_df.join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        ).collect()
        if not row.base_failed
    ]
    assert sum(row.kept == (row.quality == 1) for row in held_out) >= 0.98 * len(
        held_out
    )
