import math
import string
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from closeline.llm import language_id, queries
from closeline.llm.texts import Texts
from tests.llm.corpus import (
    create_documents_df,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "abcdeö", "south": "cdefgé"}
TRAINING_ROWS = [
    (n, generate_text(n, 60, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(20)
]


def create_labeled_df(spark, rows):
    return create_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(50, None, "north"), (51, "", "west"), (52, "zzz zzz", None)]
    return language_id.train(
        with_clashing_columns(
            create_labeled_df(spark, [*TRAINING_ROWS, *invalid_rows])
        ),
        order=3,
    )


def compute_reference_code_length(
    training_texts: list[str], text: str, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        padded = b" " * order + training_text.encode()
        for i in range(order, len(padded)):
            for depth in range(order + 1):
                counts_by_context[padded[i - depth : i]][padded[i]] += 1
    bits, padded = 0.0, b" " * order + text.encode()
    for i in range(order, len(padded)):
        excluded = set()
        for depth in reversed(range(order + 1)):
            byte_counts = counts_by_context[padded[i - depth : i]]
            if not byte_counts:
                continue
            mass = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += math.log2(mass / byte_counts.get(padded[i], len(byte_counts)))
            if padded[i] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def count_reference_ngrams(text: str, depth: int) -> dict[int, int]:
    padded = b" " * depth + text.encode()
    return dict(
        Counter(
            int.from_bytes(padded[i - depth : i + 1]) for i in range(depth, len(padded))
        )
    )


def get_ngram_counts(tree: language_id.ContextTree, depth: int) -> dict[int, int]:
    return dict(
        zip(tree.levels[depth].grams.tolist(), tree.levels[depth].counts.tolist())
    )


def test_code_lengths_match_bytewise_reference(models):
    texts = ["", "a", "ab", generate_text(99, 40, "abcdefgxyzö"), "日本 \x00"]
    training_sets = [
        [text for _, text, lang in TRAINING_ROWS if lang == language]
        for language in ALPHABETS
    ]
    expected = [
        [
            compute_reference_code_length(training_texts, text, 3)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert list(models.trees) == ["north", "south"]
    assert models.code_lengths(Texts.of(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("context", [b"abc", b"  a", b"xya", b"xyz"])
def test_byte_probabilities_sum_to_one(models, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-models.trees["north"].code_lengths(ngrams)).sum() == pytest.approx(
        1
    )


def test_identify_handles_edge_case_rows(spark, models):
    mixed_language_text = f"{generate_text(1, 100_000, ALPHABETS['north'])} {generate_text(2, 200_000, ALPHABETS['south'])}"
    texts = [
        None,
        "",
        "12 -- 34",
        mixed_language_text,
        generate_text(70, 9, ALPHABETS["north"]),
        "日本語の文章",
    ]
    rows = [*assign_doc_ids(texts), (4, texts[4]), (None, texts[4])]
    predictions = (
        language_id.identify(
            with_clashing_columns(create_documents_df(spark, rows)), models
        )
        .drop("text")
        .collect()
    )
    assert [
        (row.lang_pred, row.score, row.bits_per_byte) for row in predictions[:3]
    ] == [("und", 0.0, None)] * 3
    assert [predictions[n].lang_pred for n in (3, 4, 6, 7)] == [
        "south",
        "north",
        "north",
        "north",
    ]
    assert (
        predictions[4].score > 0.99
        and predictions[4].bits_per_byte < 4 < 8 < predictions[5].bits_per_byte
    )


def test_breaks_ties_by_language_name(spark):
    identical_models = language_id.train(
        create_labeled_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    (row,) = language_id.identify(
        create_documents_df(spark, [(1, "words")]), identical_models
    ).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined(spark, models):
    empty_models = language_id.train(create_labeled_df(spark, []))
    assert (
        language_id.identify(create_documents_df(spark, [(1, "words")]), empty_models)
        .first()
        .lang_pred
        == "und"
    )
    assert language_id.identify(create_documents_df(spark, []), models).collect() == []


def test_sample_size_limit_retains_every_language(shuffling_spark):
    sampled_models = language_id.train(
        create_labeled_df(shuffling_spark, TRAINING_ROWS), sample_bytes=1
    )
    assert list(sampled_models.trees) == ["north", "south"]
    for language, tree in sampled_models.trees.items():
        assert get_ngram_counts(tree, 4) in [
            count_reference_ngrams(text, 4)
            for _, text, lang in TRAINING_ROWS
            if lang == language
        ]


def test_model_with_over_a_million_ngrams_is_not_pruned_at_any_depth(spark):
    # Two synthetic languages of random letters, so few n-grams repeat.
    rows = [
        (n, generate_text(n, 130_000, string.ascii_letters), lang)
        for n, lang in enumerate(ALPHABETS)
    ]
    trees = language_id.train(create_labeled_df(spark, rows)).trees
    assert sum(len(tree.levels[-1].grams) for tree in trees.values()) > 1_000_000
    for _, text, lang in rows:
        assert all(
            get_ngram_counts(trees[lang], depth) == count_reference_ngrams(text, depth)
            for depth in range(5)
        )


def test_train_raises_instead_of_pruning_when_max_grams_is_exceeded(spark):
    with pytest.raises(ValueError, match="lower sample_bytes"):
        language_id.train(create_labeled_df(spark, TRAINING_ROWS), max_grams=100)


def test_holdout_split_uses_doc_id_checksum_without_label_leakage(spark, tmp_path):
    rows = [
        (doc_id, text, lang) for doc_id, (_, text, lang) in enumerate(TRAINING_ROWS)
    ]
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if crc32(str(doc_id).encode()) % 4 == 2
    }
    mislabeled_rows = [
        (doc_id, text, "west" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in rows
    ]
    results = []
    for name, input_rows in (("true", rows), ("false", mislabeled_rows)):
        create_labeled_df(spark, input_rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            sorted(queries.predicted_languages(spark, f"{tmp_path}/{name}").collect())
        )
    assert (
        results[0] == results[1]
        and held_out_ids
        and {row.doc_id for row in results[0] if row.held_out} == held_out_ids
    )


def test_holdout_accuracy_is_at_least_99_percent(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    predictions_df = queries.predicted_languages(spark, dataset_dir).join(
        queries.table(spark, dataset_dir, "documents"), "doc_id"
    )
    held_out_rows = (
        predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    )
    assert len(held_out_rows) > 200
    assert sum(row.lang == row.lang_pred for row in held_out_rows) >= 0.99 * len(
        held_out_rows
    )
