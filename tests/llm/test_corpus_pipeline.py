import pytest

import corpus_pipeline
from tests.comparing import get_physical_plan
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"

# A synthetic benchmark item and a passage, each shared by two documents.
ITEM = generate_text(1, 45)
PASSAGE = generate_text(2, 51)

# A synthetic benchmark item that appears in only one document.
STANDALONE_BENCHMARK_ITEM = generate_text(3, 45)

TEXTS = {
    1: generate_text(11, 800),
    2: f"{generate_text(11, 800)} again",
    3: f"{generate_text(13, 300)}3 {PASSAGE}",
    4: f"{PASSAGE} 4{generate_text(14, 300)}",
    5: f"{generate_text(15, 200)} {ITEM}",
    6: generate_text(16, 200_000),
    7: None,
    8: "",
    9: "12 34 -- 56",
    11: f"{ITEM} {generate_text(18, 200)}",
    12: f"{generate_text(19, 200)} {STANDALONE_BENCHMARK_ITEM}",
    None: generate_text(17, 50),
}
EXPECTED_TEXTS = {
    **TEXTS,
    3: TEXTS[3].removesuffix(f" {PASSAGE}"),
    4: TEXTS[4].removeprefix(f"{PASSAGE} "),
}


def table(spark, texts):
    return create_documents_df(
        spark,
        [
            (doc_id, text, "xx", None, text and len(text) or None)
            for doc_id, text in texts
        ],
        EXTRA_COLUMNS_DDL,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (2, STANDALONE_BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    unknown_lang_df = create_documents_df(
        spark, [(10, "日本語の文章", None, None, 6)], EXTRA_COLUMNS_DDL
    )
    table(spark, [*TEXTS.items(), (1, TEXTS[1])]).union(unknown_lang_df).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def test_each_stage_filters_documents_and_preserves_schema(spark, folder, tmp_path):
    docs_df = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows = docs_df.orderBy("doc_id").collect()
        assert docs_df.dtypes == input_dtypes and {
            value for row in rows for value in row[5:]
        } == {"extra"}
        doc_ids_by_stage.append([row.doc_id for row in rows])
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 6, 11, 12],
        [None, 1, 3, 4, 5, 6, 11, 12],
        [None, 1, 3, 4, 6, 12],
        [None, 1, 3, 4, 6],
    ]
    assert all(
        row.text == EXPECTED_TEXTS[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )


def test_full_pipeline_tokenizes_retained_documents(spark, folder, byte_bpe):
    result = corpus_pipeline.run(spark, folder).orderBy("doc_id").toArrow()
    expected = [EXPECTED_TEXTS[doc_id] for doc_id in (None, 1, 3, 4, 6)]
    assert byte_bpe.decode(result["token_ids"].combine_chunks()).to_pylist() == expected
    assert all(result["round_trip"].to_pylist())


def test_passage_dedup_keeps_one_copy_of_missed_near_duplicate_without_merging_words(
    spark, folder
):
    words = generate_text(20, 600).split()
    near_duplicate = [
        f"{word}s" if i % 120 == 60 else word for i, word in enumerate(words)
    ]
    quoting_text = f"{generate_text(21, 20)} un{' '.join(words[100:160])}ly {generate_text(22, 20)}"
    docs_df = table(
        spark, [(2, " ".join(near_duplicate)), (1, " ".join(words)), (3, quoting_text)]
    )
    assert dict(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
        .select("doc_id", "text")
        .collect()
    ) == {
        1: " ".join(words),
        3: f"{generate_text(21, 20)} un{words[100]}\n{words[159]}ly {generate_text(22, 20)}",
    }


def test_benchmark_overlap_does_not_exempt_documents_from_passage_dedup(
    spark, tmp_path
):
    # The synthetic items share an instruction prefix, which is not a leak by itself.
    instruction = generate_text(30, 16)
    items = [
        (item_id, f"{instruction} {generate_text(100 + item_id, 55)}")
        for item_id in range(12)
    ]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    first = f"{instruction} {generate_text(31, 200)}1"
    second = f"2{generate_text(32, 200)}"
    texts = [
        f"{first} {PASSAGE}",
        f"{PASSAGE} {second}",
        *(f"{generate_text(seed, 200)} {items[0][1]}" for seed in (33, 34)),
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, enumerate(texts)), str(tmp_path)
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (0, first),
        (1, second),
    ]


def test_language_filter_imputes_missing_labels_and_handles_unlabeled_corpus(
    spark, folder
):
    rows = [
        (1, generate_text(1, 300), "xx"),
        (2, generate_text(2, 30), None),
        (3, "日本語の文章", None),
        (4, "12 34", None),
    ]
    docs_df = create_documents_df(spark, rows, ", lang string")
    labeled_df = corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    assert get_physical_plan(labeled_df).count("ArrowEvalPython") == 1
    assert sorted(labeled_df.collect()) == [rows[0], (2, rows[1][1], "xx")]
    assert (
        sorted(
            corpus_pipeline.keep_known_languages(
                spark, docs_df.filter("doc_id > 1"), folder
            ).collect()
        )
        == rows[1:3]
    )


@pytest.mark.parametrize(
    "number, ids", [*enumerate([[3, 3], [1, 3], *[[1, 2, 3, 3]] * 3])]
)
def test_each_stage_handles_null_text_duplicate_rows_and_empty_input(
    spark, folder, number, ids
):
    _, stage = corpus_pipeline.STAGES[number]
    texts = {1: None, 2: "", 3: "twice over"}
    edge_case_df = with_clashing_columns(table(spark, [*texts.items(), (3, texts[3])]))
    rows = stage(spark, edge_case_df, folder).orderBy("doc_id").collect()
    if stage is corpus_pipeline.tokenize:
        assert [(row.doc_id, row.n_tokens > 0, row.round_trip) for row in rows] == [
            (n, n == 3, True) for n in ids
        ]
    else:
        assert [row[:3] for row in rows] == [
            (doc_id, texts[doc_id], "xx") for doc_id in ids
        ]
    assert stage(spark, table(spark, []), folder).collect() == []
