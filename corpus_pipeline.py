"""Convert raw documents to training tokens in five stages, materializing each stage's output as Parquet.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
All stages but the last preserve their input columns, regardless of name. Every stage handles
empty input, null IDs and texts of any length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm import bpe, language_id
from closeline.llm.decontamination import drop_contaminated
from closeline.llm.queries import default_tokenizer_path, table
from closeline.llm.rows import shuffles_released
from closeline.llm.simhash import drop_near_duplicates
from closeline.llm.suffix_dedup import remove_shared_passages
from closeline.session import build_session
from closeline.workspace import discard_materialized, materialize

# The predicted language must be more likely than all others combined, and its model must compress the text.
MIN_LANGUAGE_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0

# Deduplicating an almost entirely repeated text leaves only scattered words, not a usable document.
MIN_RETAINED_FRACTION = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on rows with a `lang`, then keep and label the documents in those languages.

    Texts that are null, empty or have no letters are dropped. A null `lang` is filled with the prediction;
    existing labels are preserved. If no row has a `lang`, there is no training data and every text
    containing a letter is kept. Duplicate rows are all kept or all dropped.
    """
    models = language_id.train(docs)
    if not models.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    # A separate filter and projection would run inference twice.
    return language_id.identify(_pack_row_struct(docs), models).select(
        F.inline(F.when(is_known_language, F.array(labelled_row)))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group.

    Identical rows count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes from `text` and update `n_chars`.

    Among texts that mostly duplicate each other, the lowest ID keeps its copy. Removal never joins two words,
    and documents retaining less than `MIN_RETAINED_FRACTION` of their text are dropped. Texts without duplicate
    passages, including null and empty ones, are unchanged. Duplicate rows get the same result.

    A benchmark item that leaked twice is also a duplicate passage. Removing it would hide the contamination but
    leave adjacent text, such as the answer. Documents with duplicate passages are therefore checked using their
    original text and dropped entirely if contaminated.
    """
    deduped_df = remove_shared_passages(_pack_row_struct(docs))
    with shuffles_released(spark):
        with_repeats_df = materialize(
            deduped_df.filter("has_repeats").select("row", "spans", "kept_text")
        )
    decontaminated_df = drop_benchmark_leaks(
        spark, with_repeats_df.select("row.doc_id", "row.text", "*"), sf_dir
    )
    is_unchanged = F.size("spans") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    retains_enough_text = F.length("kept_text") >= MIN_RETAINED_FRACTION * F.length(
        "text"
    )
    output_rows = F.when(is_unchanged, F.array("row")).when(
        retains_enough_text, F.array(updated_row)
    )
    return decontaminated_df.select(F.inline(output_rows)).union(
        deduped_df.filter("NOT has_repeats").select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, as are uncontaminated duplicate rows.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the tokens decode to the original text. Null text is treated as empty.
    """
    tokenizer = bpe.BytePairEncoding(default_tokenizer_path())
    return bpe.round_trip(docs, tokenizer).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output in the session's shared folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "source", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args, spark = parser.parse_args(), build_session()
    try:
        run(spark, args.source).write.parquet(args.output)
    finally:
        discard_materialized(spark)


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack all columns into a `row` struct so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
