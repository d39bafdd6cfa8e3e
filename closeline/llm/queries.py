"""Text operators with production settings. Queries take a SparkSession and a directory of Parquet tables.

Most return one row per document. Texts and token ids are reported as lengths and SHA-256
digests, so that two runs can be compared without storing the corpus twice.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm import bpe, chat, language_id, lexical_search, personal_data, quality
from closeline.llm.decontamination import find_leaks
from closeline.llm.detectors import STANDARD_DETECTORS
from closeline.llm.lm_scoring import score_documents
from closeline.llm.simhash import assign_near_duplicate_groups
from closeline.llm.substring_dedup import remove_repeated_words
from closeline.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_bytes
from closeline.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the production tokenizer, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes that substring deduplication removes per document, at thresholds of 400 and 200 bytes.

    A 50-word passage is often shorter than 400 bytes, so only the lower threshold detects it.
    """
    return remove_repeated_bytes(
        table(spark, data_dir, "documents"), shorter_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        _n_bytes(),
        _n_removed(),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _n_removed("shorter_spans").alias(f"n_removed_{PASSAGE_BYTES}"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the high-quality, non-toxic subset, relative to the whole corpus."""
    target_df = table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return score_documents(table(spark, data_dir, "documents"), target_df)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    tokenizer = bpe.BytePairEncoding(tokenizer_path or default_tokenizer_path())
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with its best match and all of its `leaks`."""
    leaks_df = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    best_match = F.get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    documents = table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = language_id.identify(
        documents, language_id.train(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain `text` messages as conversations and compute digests of their parsed turns and loss masks."""
    return chat.compute_digests(
        chat.format_conversations(
            messages.withColumn("parts", chat.text_to_parts("text"))
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    documents = table(spark, data_dir, "documents")
    evaluated_df = quality.apply_quality_rules(
        documents, quality.learn_rules(documents, table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the context limit."""
    counts_df = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer_path()
    )
    return counts_df.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document when all duplicate 35-word sequences are dropped."""
    deduplicated_df = remove_repeated_words(table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", _n_removed(), F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = assign_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data (PII) in each document. `spans` also includes terms that would reveal it."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detector_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.TERM_KIND
    )
    return personal_data.sanitize(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_spans(detector.kind) for detector in STANDARD_DETECTORS],
        F.sha2(format_spans(detector_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(personal_data.TERM_KIND),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("sanitized_text", F.lit("")), 256).alias("sanitized_sha256"),
    )


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item by lexical search."""
    return lexical_search.search(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")


def _n_removed(spans_column: str = "spans") -> Column:
    return F.expr(
        f"aggregate({spans_column}, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
    )
