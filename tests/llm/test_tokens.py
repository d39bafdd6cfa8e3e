import json
import random
from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closeline.llm import bpe, queries, safe_cuts
from closeline.llm.texts import Texts
from closeline.llm.token_counts import count_tokens
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.llm.sample_tables import connect_duckdb_documents

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　'stdml1.!éß日🙂́²",
    *["  ", "'re", "'ve", "'ll", "aaaa", "the", "<|endoftext|>", "<|endof", "text|>"],
]
edge_case_texts = st.lists(
    st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text()),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.default_tokenizer_path())


def ids_of(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_rows(long_text_words: int) -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  <|endoftext|>  they'll\n\n",
        "a" * 5000,
        generate_text(1, 2000).replace(" ", ""),
    ]
    return [
        *assign_doc_ids([*texts, generate_text(2, long_text_words)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]


@settings(deadline=None, max_examples=500)
@given(texts=edge_case_texts)
def test_encode_matches_tokenizers_library_and_round_trips(byte_bpe, library, texts):
    encoded = byte_bpe.encode(pa.array(texts))
    assert encoded.to_pylist() == [ids_of(library, text) for text in texts]
    assert byte_bpe.decode(encoded).to_pylist() == texts


@settings(deadline=None, max_examples=500)
@given(texts=edge_case_texts)
def test_splitting_at_word_boundaries_preserves_tokens(byte_bpe, library, texts):
    chunks, offsets = byte_bpe.splitter.cut(Texts.of(pa.array(texts)))
    encoded = [ids_of(library, chunk.decode()) for chunk in chunks.column().to_pylist()]
    concatenated = [
        sum(encoded[start:end], []) for start, end in zip(offsets, offsets[1:])
    ]
    assert concatenated == [ids_of(library, text) for text in texts]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def cut_at_blanks(request, tokenizer_dir) -> tuple:
    """Return a splitter and the reference library's encode function to validate it against."""
    content = Path(tokenizer_dir, request.param).read_bytes()
    if request.param.endswith(".json"):
        return safe_cuts.for_tokenizers(content), partial(
            ids_of, Tokenizer.from_buffer(content)
        )
    return (
        safe_cuts.for_sentencepiece(content),
        SentencePieceProcessor(model_proto=content).encode,
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts.map(" ".join), min_size=1, max_size=3))
def test_splitting_at_spaces_preserves_tokens(cut_at_blanks, texts):
    splitter, encode = cut_at_blanks
    chunks, offsets = splitter.cut(Texts.of(pa.array(texts)))
    encoded = [encode(chunk.decode()) for chunk in chunks.column().to_pylist()]
    assert [
        sum(encoded[start:end], []) for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_splits_only_at_single_interior_spaces(cut_at_blanks):
    splitter, _ = cut_at_blanks
    chunks, offsets = splitter.cut(
        Texts.of(pa.array(["a б 1  c, d ", None, "e", " f"]))
    )
    assert [chunk.decode() for chunk in chunks.column().to_pylist()] == [
        "a",
        "б",
        "1  c, d ",
        "e",
        " f",
    ]
    assert offsets.tolist() == [0, 3, 3, 4, 5]


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {"normalizer": {"type": "Prepend"}},
        {"added_tokens": [{"content": "two words"}]},
    ],
)
def test_splitting_is_disabled_when_it_could_change_tokens(tokenizer_dir, change):
    spec = json.loads(Path(tokenizer_dir, "word_bpe_49k.json").read_bytes())
    assert safe_cuts.for_tokenizers(json.dumps(spec | change).encode()) is None


def test_decode_matches_tokenizers_library_for_arbitrary_ids(byte_bpe, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(300), 50256, 60000], k=length) for length in range(200)
    ]
    assert byte_bpe.decode(pa.array(sequences)).to_pylist() == library.decode_batch(
        sequences, False
    )
    assert byte_bpe.decode(pa.array([None, [None, -1, 64]])).to_pylist() == ["", "a"]


def test_rejects_unsupported_bpe_variants(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.BytePairEncoding(f"{tokenizer_dir}/word_bpe_49k.json")


def test_round_trip_preserves_edge_case_rows(spark, byte_bpe, library):
    rows = generate_edge_case_rows(200_000)
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    expected = [
        (doc_id, ids_of(library, text), text or "", "extra") for doc_id, text in rows
    ]
    for result_df in (
        bpe.decode(bpe.encode(documents_df, byte_bpe), byte_bpe),
        bpe.round_trip(documents_df, byte_bpe),
    ):
        actual = result_df.select("doc_id", "token_ids", "decoded", "origin").collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert bpe.round_trip(create_documents_df(spark, []), byte_bpe).collect() == []


@pytest.mark.parametrize(
    "name, long_words", [("byte_bpe_50k.json", 200_000), ("word_bpe_49k.json", 20_000)]
)
def test_token_counts_match_tokenizers_library(spark, tokenizer_dir, name, long_words):
    rows = generate_edge_case_rows(long_words)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    counts_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, rows)),
        f"{tokenizer_dir}/{name}",
    )
    expected = [(doc_id, len(ids_of(tokenizer, text))) for doc_id, text in rows]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_tokens").collect()
    ) == to_sorted_tuples(expected)


def test_token_counts_match_sentencepiece(spark, tokenizer_dir):
    rows = generate_edge_case_rows(20_000)
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    tokenizer = SentencePieceProcessor(model_file=path)
    actual = (
        count_tokens(create_documents_df(spark, rows), path)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, byte_bpe):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), byte_bpe), byte_bpe
        ).collect()
        == []
    )
    assert (
        count_tokens(
            create_documents_df(spark, []), queries.default_tokenizer_path()
        ).collect()
        == []
    )


def test_reports_match_tokenizers_library_across_arrow_batches(
    spark, data_dir, library
):
    session = spark.newSession()
    dataset_dir = f"{data_dir}/sf0.001"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected_digests, expected_lengths = [], []
    for doc_id, text in (
        connect_duckdb_documents(dataset_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    ):
        ids = ids_of(library, text)
        serialized_ids = ",".join(map(str, ids))
        expected_digests.append(
            (
                doc_id,
                len(ids),
                sha256(serialized_ids.encode()).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
        expected_lengths.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
    assert to_sorted_tuples(
        queries.bpe_round_trip(session, dataset_dir).collect()
    ) == to_sorted_tuples(expected_digests)
    assert to_sorted_tuples(
        queries.token_lengths(session, dataset_dir).collect()
    ) == to_sorted_tuples(expected_lengths)


def test_round_trip_encodes_each_text_once(spark, data_dir):
    plan = get_physical_plan(queries.bpe_round_trip(spark, f"{data_dir}/sf0.001"))
    assert (
        plan.count("encode_and_decode(") == plan.count("EvalPython") == 1
        and "Exchange" not in plan
    )
