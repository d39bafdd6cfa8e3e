"""Byte-level BPE encoding and decoding, with merges vectorized across words in numpy."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.llm.arrays import (
    find,
    gather,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from closeline.llm.batches import (
    make_arrow_udf,
    flatten_list_array,
    to_list_array,
    to_struct_array,
)
from closeline.llm.pretokenize import WordSplitter, is_plain_byte_level
from closeline.llm.texts import Texts

NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to themselves in a vocabulary file. All others map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(documents: DataFrame, tokenizer: "BytePairEncoding") -> DataFrame:
    """Tokenize `text` into `token_ids`, matching the tokenizers library without adding special tokens.

    Null or empty text produces an empty array. Special token strings in the text are encoded as those tokens.
    No truncation is applied. Rows are processed independently, so duplicate rows and null ids are preserved.
    Other columns pass through, except an existing `token_ids`. Empty input produces empty output.
    """
    encode_udf = make_arrow_udf(documents.sparkSession, tokenizer.encode, "array<int>")
    # Wrap the UDF in a generator so the optimizer cannot inline it into every expression that uses the ids.
    return documents.withColumn(
        "token_ids", F.explode_outer(F.array(encode_udf(F.make_valid_utf8("text"))))
    )


def decode(df: DataFrame, tokenizer: "BytePairEncoding") -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded",
        make_arrow_udf(df.sparkSession, tokenizer.decode, "string")("token_ids"),
    )


def round_trip(documents: DataFrame, tokenizer: "BytePairEncoding") -> DataFrame:
    """Encode and decode in a single UDF, which needs one Python worker per task instead of two.

    Null or empty text produces empty `token_ids` and `decoded`. No truncation is applied. Rows are processed
    independently, so duplicate rows and null ids are preserved. Other columns pass through unless they share
    a name with an output column. Empty input produces empty output.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return to_struct_array(token_ids=ids, decoded=tokenizer.decode(ids))

    round_trip_udf = make_arrow_udf(
        documents.sparkSession,
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )
    result = round_trip_udf(F.make_valid_utf8("text"))
    return documents.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


class BytePairEncoding:
    """An array-backed byte-level BPE tokenizer. The vocabulary is loaded once and serialized with the tasks."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            not is_plain_byte_level(spec)
            or model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocabulary = model["vocab"]
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }

        self.splitter = WordSplitter(spec)
        id_to_bytes = {
            token_id: content for content, token_id in self.splitter.added.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self.size = max(id_to_bytes) + 1
        self.spellings = Texts.of(
            pa.array(
                [id_to_bytes.get(token_id) for token_id in range(self.size + 1)],
                pa.binary(),
            )
        )
        self.byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        # Bytes that are never adjacent in a token cannot merge. Splitting there means even long words need few passes.
        self.joinable = np.zeros((256, 256), bool)
        pair_starts = concat_ranges(
            self.spellings.offsets[:-1],
            np.maximum(np.diff(self.spellings.offsets) - 1, 0),
        )
        self.joinable[
            self.spellings.data[pair_starts], self.spellings.data[pair_starts + 1]
        ] = True

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        keys = np.array(
            [vocabulary[left] * self.size + vocabulary[right] for left, right in pairs],
            np.int64,
        )
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]

    def encode(self, column: pa.Array) -> pa.Array:
        words, row_offsets = self.splitter.cut(Texts.of(column), self.joinable)
        unique_words, inverse_indices = words.distinct()
        ids, offsets = gather(
            *self._merge(*self._symbols(unique_words)), inverse_indices
        )
        return to_list_array(ids, offsets[row_offsets])

    def decode(self, column: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(column)
        ids = ids.fill_null(-1).to_numpy()
        data, byte_offsets = gather(
            *self.spellings, np.where((ids < 0) | (ids >= self.size), self.size, ids)
        )
        texts = Texts(data, byte_offsets[offsets]).column().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and their offsets: one symbol per byte, or a single one for an added token."""
        data, offsets = Texts.of(words)
        added_indices = (
            pc.index_in(words, pa.array(list(self.splitter.added), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        symbols = self.byte_ids[data]
        lengths = np.where(added_indices >= 0, 1, np.diff(offsets))
        symbols[offsets[:-1][added_indices >= 0]] = np.array(
            list(self.splitter.added.values())
        )[added_indices[added_indices >= 0]]
        return symbols[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(
            lengths
        )

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge all occurrences of each word's lowest-ranked pair, skipping fully merged words."""
        keep_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        word_indices = parent_indices(offsets)
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        stale = np.ones(len(symbols), bool)
        while len(positions):
            ranks[stale] = NO_MERGE
            pair_starts = np.flatnonzero(
                stale[:-1] & (word_indices[:-1] == word_indices[1:])
            )
            ranks[pair_starts] = self._rank(
                symbols[positions[pair_starts]], symbols[positions[pair_starts + 1]]
            )

            word_starts = find_run_starts(word_indices)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_indices)),
            )
            is_active = min_ranks != NO_MERGE
            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions[merge_starts]] = self.merged_ids[ranks[merge_starts]]
            keep_mask[positions[merge_starts + 1]] = is_active[merge_starts + 1] = False

            stale = np.zeros(len(positions), bool)
            stale[merge_starts] = stale[merge_starts - 1] = True
            active = np.flatnonzero(is_active)
            positions = positions[active]
            word_indices = word_indices[active]
            ranks = ranks[active]
            stale = stale[active]
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A few pairs account for most of a text, so dictionary-encode to look up each distinct pair only once.
        keys = pa.array(left.astype(np.int64) * self.size + right).dictionary_encode()
        index, found = find(self.pair_keys, keys.dictionary.to_numpy())
        return np.where(found, self.pair_ranks[index], NO_MERGE)[
            keys.indices.to_numpy()
        ]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting with the leftmost."""
    run_starts = find_run_starts(pair_starts - np.arange(len(pair_starts)))
    return pair_starts[
        concat_ranges(0, np.diff(run_starts, append=len(pair_starts))) % 2 == 0
    ]
