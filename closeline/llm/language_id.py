"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a byte-level context tree. A byte is predicted from the longest context seen in
training. If it never followed that context, the model encodes an escape and backs off to the next
shorter context, excluding the bytes already ruled out. Statistics are frozen after training, so a
text's code length is independent of other texts. The language with the shortest code is predicted.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.joins import lookup_join
from closeline.llm.arrays import find, parent_indices, find_run_starts, segment_sums
from closeline.llm.batches import make_arrow_udf, map_texts, to_struct_array
from closeline.llm.rows import scratch_tables
from closeline.llm.texts import Texts

UNDETERMINED = "und"
MODEL_ORDER = 4
SAMPLE_BYTES = 8 << 20

# Every task holds all trees in memory, at tens of bytes per n-gram.
MAX_NGRAMS = 20_000_000

RESULT_COLUMNS = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}


def train(
    labelled_docs: DataFrame,
    order: int = MODEL_ORDER,
    sample_bytes: int = SAMPLE_BYTES,
    max_grams: int = MAX_NGRAMS,
) -> "LanguageModels":
    """Train a PPM model per `lang` on `text`, with contexts of `order` bytes. Rows missing either column are skipped.

    A language with more than `sample_bytes` of text is trained on a deterministic random sample of
    whole documents (at least one) totalling about that size. The trees store every n-gram in the
    sample, at most one per byte, so the sample size bounds the data collected and sent to tasks for
    each language. N-grams are never pruned: if the total across languages exceeds `max_grams`,
    a ValueError is raised before any are collected. Duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) / 2**52
    valid_docs = labelled_docs.filter("lang IS NOT NULL AND text != ''").select(
        "lang", "text", sample_key.alias("draw")
    )
    with scratch_tables(labelled_docs.sparkSession) as checkpoint:
        total_bytes = F.sum(F.octet_length("text"))
        fractions = checkpoint(
            valid_docs.groupBy("lang").agg(
                F.greatest(sample_bytes / total_bytes, F.min("draw")).alias("share")
            )
        )
        sample = (
            lookup_join(valid_docs, fractions, "lang")
            .filter("draw <= share")
            .select("lang", "text")
        )
        partial_counts = map_texts(
            sample,
            partial(_count_ngrams, order=order),
            "lang string, gram long, count long",
        )
        gram_counts = checkpoint(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        if (n_grams := gram_counts.count()) > max_grams:
            raise ValueError(
                f"the models would hold {n_grams} grams; lower sample_bytes or order, or raise max_grams"
            )
        table = gram_counts.toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify(documents: DataFrame, models: "LanguageModels") -> DataFrame:
    """Predict each document's language from its `text` alone, without truncation. Adds these columns:

    - `lang_pred`: the language with the shortest code length, with ties broken alphabetically;
    - `score`: its posterior probability under a uniform prior over the trained languages;
    - `bits_per_byte`: its code length per byte, which is high for a language or script unseen in training.

    Texts that are null or contain no letters get `und`, score 0 and null bits, as do all texts if no
    language was trained. Rows are scored independently, so duplicate rows and null ids are preserved.
    Other columns pass through unless a result column overwrites them. Empty input returns no rows.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RESULT_COLUMNS.items()
    )
    prediction = make_arrow_udf(documents.sparkSession, models.predict, schema)("text")
    return documents.withColumns({name: prediction[name] for name in RESULT_COLUMNS})


class _Level(NamedTuple):
    """The nodes at one depth of a context tree. Each n-gram is a context plus its successor byte."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray
    # Total count of this context's successor bytes in its parent context, excluded there after an escape.
    parent_share: np.ndarray


class ContextTree:
    """One language's PPM model (escape method C with exclusion). N-grams are packed as big-endian integers."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            level_grams, inverse = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            context_starts = find_run_starts(level_grams >> 8)
            parent_counts = np.ones(len(level_grams))
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(level_grams, depth))
                ]
            self.levels.append(
                _Level(
                    grams=level_grams,
                    counts=level_counts,
                    contexts=level_grams[context_starts] >> 8,
                    totals=np.add.reduceat(level_counts, context_starts),
                    n_followers=np.diff(context_starts, append=len(level_grams)),
                    parent_share=np.add.reduceat(parent_counts, context_starts),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], depth + 1)
            node, has_context = find(level.contexts, suffixes >> 8)
            leaf, has_gram = find(level.grams, suffixes)
            escapes = level.n_followers[node]
            inverse_prob = (level.totals[node] - excluded + escapes) / np.where(
                has_gram, level.counts[leaf], escapes
            )
            bits[pending] += np.log2(np.where(has_context, inverse_prob, 1))
            pending = pending[~has_gram]
            excluded = np.where(has_context, level.parent_share[node], 0)[~has_gram]
        bits[pending] += np.log2(256 - excluded)
        return bits


class LanguageModels(NamedTuple):
    """A frozen context tree for each language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        grams = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        unique_grams, inverse = np.unique(
            grams.dictionary.to_numpy(), return_inverse=True
        )
        gram_idx = inverse[grams.indices.to_numpy()]
        bits = [
            segment_sums(tree.code_lengths(unique_grams)[gram_idx], texts.offsets)
            for tree in self.trees.values()
        ]
        return np.column_stack(bits)

    def predict(self, column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(column), 1))
        has_letter = (
            pc.match_substring_regex(column, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        can_predict = has_letter & bool(self.trees)
        min_bits = bits.min(axis=1)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                np.where(can_predict, bits.argmin(axis=1) + 1, 0)
            ),
            score=np.where(
                can_predict, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0
            ),
            bits_per_byte=pa.array(
                min_bits / np.maximum(np.diff(texts.offsets), 1), mask=~can_predict
            ),
        )


def _count_ngrams(batch: pa.RecordBatch, order: int) -> dict:
    texts = Texts.of(batch["text"])
    languages = batch["lang"].dictionary_encode()
    grams = _extract_ngrams(texts, order)
    gram_lang_ids = languages.indices.to_numpy()[parent_indices(texts.offsets)]
    lang_ids = range(len(languages.dictionary))
    unique_grams, counts = zip(
        *(np.unique(grams[gram_lang_ids == i], return_counts=True) for i in lang_ids)
    )
    return {
        "lang": languages.dictionary.take(
            np.repeat(lang_ids, list(map(len, unique_grams)))
        ),
        "gram": np.concatenate(unique_grams),
        "count": np.concatenate(counts),
    }


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte with the preceding `order` bytes. Texts are left-padded with spaces to mimic a word boundary."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.data])
    grams = _last_bytes(
        np.ndarray(len(texts.data), ">i8", padded, offset=1, strides=(1,)), order + 1
    )
    for prefix_len in range(1, order + 1):
        positions = (
            texts.offsets[:-1][np.diff(texts.offsets) >= prefix_len] + prefix_len - 1
        )
        space_padding = (
            int.from_bytes(b" " * (order + 1 - prefix_len)) << 8 * prefix_len
        )
        grams[positions] = _last_bytes(grams[positions], prefix_len) | space_padding
    return grams


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & (1 << 8 * n_bytes) - 1
