"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

Rare word n-grams from the items serve as seeds. Joining on the seeds yields candidate passages,
and local alignment then scores each passage against the full item.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.joins import lookup_join
from closeline.llm.alignment import GAP, MATCH, align, compute_masked_scores
from closeline.llm.arrays import (
    GOLDEN_RATIO_64,
    gather,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from closeline.llm.batches import (
    make_arrow_udf,
    flatten_list_array,
    to_list_array,
    map_texts,
    to_struct_array,
)
from closeline.llm.hash_filter import HashFilter
from closeline.llm.rows import (
    Materializer,
    join_results,
    origin,
    scratch_tables,
    get_column_type,
)
from closeline.llm.texts import Texts, Words
from closeline.workspace import materialize

# Lookup table by byte value: true for ASCII letters and digits and for all non-ASCII bytes.
_WORD_BYTES = np.array([value > 127 or chr(value).isalnum() for value in range(256)])

# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"

# A shape lists an n-gram's word offsets from its first word. N-grams with the same words match regardless of
# shape, so these skip-grams still match when every second or third word is replaced, deleted or inserted.
Shape = tuple[int, ...]
SPACED_SHAPES = ((0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 4, 6))


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of `seed_words` consecutive item words whose probability under a unigram model
    of the corpus is at most `max_chance`. The n-gram's own frequency is not used, because a widely
    leaked item would inflate it and go undetected. The `rarest_share` of an item's n-grams are seeds
    regardless of probability, as is the rarest n-gram in every window of `min_words` words, so every
    quotation of that length contains a seed. Evenly spaced edits can break all of these seeds, so
    rare n-grams with the `SPACED_SHAPES` are also used.

    Alignment scores +2 per matching word and -1 per substitution, insertion or deletion. Similarity is the
    fraction of the item's maximum score: 0.5 means half the item, or all of it with a third replaced.
    A leak must reach `min_similarity` or, regardless of item length, the score of `min_words` matching words.
    In scripts without spaces each character is a word, so such items may need a higher `min_words`.

    Any `template_words` consecutive words shared by more than `max_sharers` distinct items are treated as a
    template (such as an instruction) and do not identify an item. A leak must then also reach one of the two
    thresholds on the item's non-template words alone, if it has any. Likewise, an n-gram shared by that many
    items is not considered rare, and is a seed only if the item or a quotation has no other.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    rarest_share: float = 0.5
    min_similarity: float = 0.5
    min_words: int = 13
    template_words: int = 8
    max_sharers: int = 10

    @property
    def shapes(self) -> list[Shape]:
        return list(dict.fromkeys([tuple(range(self.seed_words)), *SPACED_SHAPES]))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    sensitivity: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id`, `text`) found in each document, and a `contaminated` flag.

    Each leak has the `item_id`, its best `similarity`, and `start` and exclusive `end` word offsets into the
    document. Leaks are sorted by descending similarity, then ID. Words are lowercased runs of letters and
    digits. Each text is searched in full without chunking, regardless of length.

    Null and empty texts are clean, and items shorter than a seed never match. Duplicate documents get the
    same result, items that share an ID count as one, and IDs may be null. Other columns pass through unless
    they collide with an output column. Empty `documents` yield no rows; an empty `benchmark` yields no leaks.
    """
    with_leaks = join_results(
        documents, _compute_leaks(documents, benchmark, sensitivity), "leaks"
    )
    return with_leaks.withColumns(
        {"contaminated": F.isnotnull("leaks"), "leaks": F.coalesce("leaks", F.array())}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    sensitivity: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, leaving the columns unchanged."""
    leaks = _compute_leaks(documents, benchmark, sensitivity).select("origin")
    return documents.join(leaks, origin() == leaks["origin"], "left_anti")


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, sensitivity: LeakThresholds
) -> DataFrame:
    """Return `origin` and `leaks` for each contaminated document."""
    spark = documents.sparkSession
    texts = documents.select(origin().alias("origin"), "text")
    with scratch_tables(spark) as store:
        hash_words_udf = make_arrow_udf(
            spark,
            lambda column: to_list_array(*_hash_normalized_words(column)),
            "array<long>",
        )
        tokenized = benchmark.select(
            F.struct("item_id").alias("id"), hash_words_udf("text").alias("item_words")
        )
        deduplicated = tokenized.groupBy("item_words").agg(
            F.collect_set("id").alias("ids")
        )
        items = store(deduplicated.withColumn("item", F.xxhash64("item_words")))
        words, shared_ngrams = _explode_item_words(texts, items, sensitivity, store)
        passages = store(
            _find_candidate_passages(
                texts,
                store(_select_seeds(words, shared_ngrams, sensitivity)),
                sensitivity,
                store,
            )
        )
        word_masks = words.groupBy("item").agg(
            F.expr("sort_array(collect_list(struct(offset, is_own))).is_own AS is_own")
        )
        scored = _align(
            lookup_join(passages, store(items.join(word_masks, "item")), "item"),
            sensitivity,
        )
        scored = scored.select("*", F.inline("ids"))

        leak = F.struct("item_id", "similarity", "start", "end").alias("leak")
        best_matches = scored.groupBy("origin", "item_id").agg(
            F.min(F.struct(-F.col("similarity"), leak)).alias("ranked")
        )
        return materialize(
            best_matches.groupBy("origin").agg(
                F.sort_array(F.collect_list("ranked"))["leak"].alias("leaks")
            )
        )


def _explode_item_words(
    texts: DataFrame, items: DataFrame, sensitivity: LeakThresholds, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return one row per `item` word, and the item count (`sharers`) of each `gram` that exceeds `max_sharers`.

    Each word has its `offset`, corpus `frequency`, a non-template flag (`is_own`) and the n-grams that start at it.
    """
    ngram_names = [f"gram_{index}" for index in range(len(sensitivity.shapes))] + [
        "phrase"
    ]
    ngram_columns = {
        name: make_arrow_udf(
            texts.sparkSession, partial(_hash_item_ngrams, shape=shape), "array<long>"
        )("item_words")
        for name, shape in zip(
            ngram_names, [*sensitivity.shapes, range(sensitivity.template_words)]
        )
    }
    explode_expr = (
        f"posexplode(arrays_zip(item_words, {', '.join(ngram_names)})) AS (offset, at)"
    )
    words = store(
        items.withColumns(ngram_columns)
        .selectExpr("item", "size(item_words) AS length", explode_expr)
        .selectExpr(
            "item",
            "length",
            "offset",
            "at.item_words AS word",
            *[f"at.{name}" for name in ngram_names],
        )
    )
    item_ngrams = words.select(
        "item", F.explode(F.array_compact(F.array(*ngram_names))).alias("gram")
    ).distinct()
    item_counts = item_ngrams.groupBy("gram").agg(F.count("*").alias("sharers"))
    shared_ngrams = store(
        item_counts.filter(F.col("sharers") > sensitivity.max_sharers)
    )

    partial_counts = map_texts(
        texts.select("text"),
        partial(_count_words, wanted=HashFilter(words, "word")),
        "word long, n long",
    )
    word_counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_corpus_words = word_counts.filter("word IS NULL").agg(F.sum("n")).first()[0] or 0

    item_window = Window.partitionBy("item")
    in_template = (
        F.count("sharers").over(
            item_window.orderBy("offset").rowsBetween(1 - sensitivity.template_words, 0)
        )
        > 0
    )
    annotated = (
        lookup_join(
            lookup_join(words, word_counts, "word", "left"),
            shared_ngrams.withColumnRenamed("gram", "phrase"),
            "phrase",
            "left",
        )
        .withColumns(
            {
                "frequency": (F.zeroifnull("n") + 1) / (n_corpus_words + 1),
                "in_template": in_template,
            }
        )
        .withColumn(
            "is_own",
            ~F.col("in_template") | F.bool_and("in_template").over(item_window),
        )
    )
    return store(annotated.drop("sharers")), shared_ngrams


def _select_seeds(
    words: DataFrame, shared_ngrams: DataFrame, sensitivity: LeakThresholds
) -> DataFrame:
    """Select each item's rare n-grams, returning `seed`, `item`, the item's `length` and the seed's `offset`."""
    item_window = Window.partitionBy("item").orderBy("offset")
    lookahead_window = item_window.rowsBetween(0, sensitivity.min_words - 1)
    ngram_structs = [
        F.struct(
            F.lit(index).alias("shape"),
            F.col(f"gram_{index}").alias("gram"),
            math.prod(
                F.lead("frequency", distance).over(item_window) for distance in shape
            ).alias("chance"),
            (
                F.lit(index == 0)
                & (F.count_if("is_own").over(lookahead_window) == sensitivity.min_words)
            ).alias("opens_quotation"),
        )
        for index, shape in enumerate(sensitivity.shapes)
    ]
    ngrams = words.withColumn("grams", F.array(*ngram_structs)).select(
        "item", "length", "offset", F.inline("grams")
    )

    shape_window = Window.partitionBy("item", "shape")
    offset_window = shape_window.orderBy("offset")
    max_distance = max(sensitivity.min_words - sensitivity.seed_words, 0)
    is_rare = (F.col("chance") <= sensitivity.max_chance) | (
        F.col("rarer") <= sensitivity.rarest_share
    )
    return (
        lookup_join(ngrams.filter("gram IS NOT NULL"), shared_ngrams, "gram", "left")
        .fillna(0, "sharers")
        # `chance` is at most 1, so n-grams are ranked by item count (`sharers`) first.
        .withColumn("rank", F.col("sharers") + F.col("chance"))
        .withColumn(
            "least",
            F.when(
                F.col("opens_quotation"),
                F.min("rank").over(offset_window.rowsBetween(0, max_distance)),
            ),
        )
        .withColumn(
            "needed",
            F.col("rank")
            == F.max("least").over(offset_window.rowsBetween(-max_distance, 0)),
        )
        .withColumn("rarer", F.percent_rank().over(shape_window.orderBy("rank")))
        .withColumn(
            "identifies",
            F.col("sharers") == F.min("sharers").over(Window.partitionBy("item")),
        )
        .filter(F.col("needed") | F.col("identifies") & is_rare)
        .selectExpr("gram AS seed", "item", "length", "offset")
    )


def _find_candidate_documents(
    texts: DataFrame, shapes: Sequence[Sequence[int]], seeds: DataFrame
) -> DataFrame:
    """Return the `words` and candidate n-grams (`probes`) of each document that may contain a seed."""
    schema = f"origin {get_column_type(texts, 'origin')}, words array<long>, probes array<struct<seed:long,position:long>>"
    return map_texts(
        texts,
        partial(_probe_seeds, shapes=shapes, wanted=HashFilter(seeds, "seed")),
        schema,
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, sensitivity: LeakThresholds, store: Materializer
) -> DataFrame:
    """Return the passages (`start`, `words`) that may contain an `item`, merging overlapping spans per item.

    The scan keeps only documents that may contain a seed, so clean text is never shuffled.
    Seeds of a widely leaked item are hot keys and are salted.
    """
    candidates = store(_find_candidate_documents(texts, sensitivity.shapes, seeds))
    probes = candidates.select("origin", F.inline("probes"))
    # Bound the number of inserted words an alignment can have and still score as a leak.
    min_matches = F.least(
        F.col("length") * sensitivity.min_similarity, F.lit(sensitivity.min_words)
    )
    max_insertions = F.ceil((F.col("length") - min_matches) * MATCH / -GAP)
    start = F.col("position") - F.col("offset")
    hits = lookup_join(probes, seeds, "seed").select(
        "origin",
        "item",
        (start - max_insertions).alias("start"),
        (start + F.col("length") + max_insertions).alias("end"),
    )
    span_window = Window.partitionBy("origin", "item").orderBy("start")
    merged_spans = store(
        hits.distinct()
        .withColumn("opens", F.col("start") > F.lag("end").over(span_window))
        .withColumn("run", F.count_if("opens").over(span_window))
        .groupBy("origin", "item", "run")
        .agg(
            F.greatest(F.min("start"), F.lit(0)).alias("start"),
            F.max("end").alias("end"),
        )
        .groupBy("origin")
        .agg(F.collect_list(F.struct("item", "start", "end")).alias("stretches"))
    )
    return (
        candidates.join(merged_spans, "origin")
        .select("origin", "words", F.inline("stretches"))
        .selectExpr(
            "origin", "item", "start", "slice(words, start + 1, end - start) AS words"
        )
    )


def _align(pairs: DataFrame, sensitivity: LeakThresholds) -> DataFrame:
    """Align passages with their items and keep the leaks. Within a batch, an item's passages are aligned together."""

    def meets_threshold(scores: np.ndarray, n_words: int) -> np.ndarray:
        return (scores / (MATCH * n_words) >= sensitivity.min_similarity) | (
            scores >= MATCH * sensitivity.min_words
        )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_order = np.argsort(batch["item"].to_numpy(), kind="stable")
            words, offsets = flatten_list_array(batch["words"])
            results = np.zeros((3, len(batch)), np.int64)
            is_leak = np.zeros(len(batch), bool)
            for rows in np.split(
                item_order, find_run_starts(batch["item"].to_numpy()[item_order])[1:]
            ):
                item, non_template = (
                    batch[name][rows[0]].values.to_numpy(False)
                    for name in ("item_words", "is_own")
                )
                passages = gather(words.to_numpy(), offsets, rows)
                results[:, rows] = align(item, *passages)
                is_leak[rows] = meets_threshold(results[0, rows], len(item))
                if not non_template.all():
                    is_leak[rows] &= meets_threshold(
                        compute_masked_scores(item, non_template, *passages),
                        non_template.sum(),
                    )
            max_score = MATCH * pc.list_value_length(batch["item_words"]).to_numpy()
            starts = batch["start"].to_numpy()
            metrics = {
                "similarity": results[0] / max_score,
                "start": starts + results[1],
                "end": starts + results[2],
            }
            yield pa.record_batch(
                {"origin": batch["origin"], "ids": batch["ids"], **metrics}
            ).filter(is_leak)

    key_schema = ", ".join(
        f"{name} {get_column_type(pairs, name)}" for name in ("origin", "ids")
    )
    return pairs.mapInArrow(
        score_batches, f"{key_schema}, similarity double, start long, end long"
    )


def _hash_normalized_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, ignoring case and punctuation, and the offset of each text's first word."""
    column = pc.replace_substring_regex(
        pc.utf8_lower(column), _NON_ASCII_SEPARATOR, " "
    )
    # Normalize the sharp s: uppercasing expands it to "SS", which lowercasing does not reverse.
    column = pc.replace_substring(
        pc.replace_substring_regex(column, _UNSPACED_SCRIPTS, r" \1 "), "ß", "ss"
    )
    words = Words.of(Texts.of(column), _WORD_BYTES)
    return words.spelled.hashes(), words.offsets


def _hash_spaced_ngrams(words: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """Hash the n-gram of the given `shape` at every start position where it fits."""
    count = max(len(words) - shape[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for distance in shape:
        hashes += words[distance : distance + count].view(np.uint64)
        hashes *= GOLDEN_RATIO_64
    return hashes.view(np.int64)


def _hash_item_ngrams(column: pa.Array, shape: Sequence[int]) -> pa.Array:
    words, offsets = flatten_list_array(column)
    counts = np.maximum(np.diff(offsets) - shape[-1], 0)
    return to_list_array(
        _hash_spaced_ngrams(words.to_numpy(), shape)[
            concat_ranges(offsets[:-1], counts)
        ],
        lengths_to_offsets(counts),
    )


def _count_words(batch: pa.RecordBatch, wanted: HashFilter) -> dict:
    """Count the words that pass the `wanted` filter. An extra row with a null word holds the total word count."""
    words, _ = _hash_normalized_words(batch["text"])
    unique_words, counts = np.unique(words[wanted.passes(words)], return_counts=True)
    return {
        "word": pa.concat_arrays([pa.array(unique_words), pa.nulls(1, pa.int64())]),
        "n": np.append(counts, len(words)),
    }


def _probe_seeds(
    batch: pa.RecordBatch, shapes: Sequence[Sequence[int]], wanted: HashFilter
) -> dict:
    words, offsets = _hash_normalized_words(batch["text"])

    def find_hits(shape: Shape) -> np.ndarray:
        ngrams = _hash_spaced_ngrams(words, shape)
        positions = np.flatnonzero(wanted.passes(ngrams))
        rows = np.searchsorted(offsets, positions, "right") - 1
        return np.stack([rows, positions, ngrams[positions]])[
            :, positions + shape[-1] < offsets[rows + 1]
        ]

    hits = np.hstack([find_hits(shape) for shape in shapes])
    rows, positions, ngrams = hits[:, np.argsort(hits[0], kind="stable")]
    run_starts = find_run_starts(rows)
    return {
        "origin": batch["origin"].take(rows[run_starts]),
        "words": to_list_array(*gather(words, offsets, rows[run_starts])),
        "probes": to_list_array(
            to_struct_array(seed=ngrams, position=positions - offsets[rows]),
            np.append(run_starts, len(rows)),
        ),
    }
