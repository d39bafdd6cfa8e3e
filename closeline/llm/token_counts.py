"""Per-document token counts. Only counts are returned to the JVM; token ids are discarded after each batch."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closeline.llm import safe_cuts
from closeline.llm.arrays import segment_sums
from closeline.llm.batches import limit_arrow_batch_size, iter_slices
from closeline.llm.texts import Texts

# Bytes of text per splitter call and per tokenizer call, respectively.
SPLIT_BATCH_BYTES = 2 << 20
ENCODE_BATCH_BYTES = 64 << 10

# Size limit for the chunks in each task's token count cache. Uncached chunks are re-encoded when they recur.
MAX_CACHE_BYTES = 4 << 20

TokenCountFn = Callable[[list[str]], list[int]]


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of `text`, using a tokenizers `.json` or sentencepiece `.model` file.

    No BOS/EOS tokens, truncation or padding are applied. Special tokens within a text follow the
    library's default handling. The tokenizer file is only needed on the driver.

    Texts are split into chunks at boundaries no token can span (see `safe_cuts`). This bounds tokenizer
    memory by the longest chunk and avoids re-encoding duplicate chunks. Texts are not split if the
    tokenizer has no known safe boundary.

    Null and empty texts have 0 tokens. Rows are processed independently, so duplicates and null ids are
    preserved, as are all columns except an existing `n_tokens`. Empty input produces empty output.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _FORMATS:
        raise ValueError(f"expected a .json or .model file, not {path.name}")
    content = path.read_bytes()
    load_tokenizer, find_splitter = _FORMATS[path.suffix]
    splitter = find_splitter(content)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(load_tokenizer(content), splitter)
        count_fn = counter.by_pieces if splitter else counter.whole
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        count_fn(texts[rows])
                        for rows in iter_slices(texts, SPLIT_BATCH_BYTES)
                    ]
                )
            )

    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("n_tokens", count_tokens_udf(F.make_valid_utf8("text")))


class _TokenCounter:
    def __init__(self, lengths: TokenCountFn, splitter: safe_cuts.Splitter | None):
        self.lengths, self.splitter = lengths, splitter
        self.known_pieces = pa.array([], pa.large_binary())
        self.known_counts = np.zeros(0, np.int64)

    def whole(self, texts: pa.Array) -> np.ndarray:
        """Count tokens without splitting texts, batching by byte size rather than row count."""
        texts, counts = texts.cast(pa.large_string()).fill_null(""), np.zeros(
            len(texts), np.int64
        )
        for rows in iter_slices(texts, ENCODE_BATCH_BYTES):
            counts[rows] = self.lengths(
                texts[rows].to_numpy(zero_copy_only=False).tolist()
            )
        return counts

    def by_pieces(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = self.splitter.cut(Texts.of(texts))
        distinct_chunks, inverse_indices = chunks.distinct()
        cache_indices = (
            pc.index_in(distinct_chunks, self.known_pieces).fill_null(-1).to_numpy()
        )
        counts = np.append(self.known_counts, 0)[cache_indices]
        is_cache_miss = cache_indices < 0
        new_chunks = distinct_chunks.filter(is_cache_miss)
        counts[is_cache_miss] = self.whole(new_chunks)
        if self.known_pieces.nbytes + new_chunks.nbytes <= MAX_CACHE_BYTES:
            self.known_pieces = pa.concat_arrays([self.known_pieces, new_chunks])
            self.known_counts = np.concatenate(
                [self.known_counts, counts[is_cache_miss]]
            )
        return segment_sums(counts[inverse_indices], offsets)


def _load_tokenizers(content: bytes) -> TokenCountFn:
    # Spark allocates one core per task, but the library defaults to one thread per machine core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def _load_sentencepiece(content: bytes) -> TokenCountFn:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


_FORMATS = {
    ".json": (_load_tokenizers, safe_cuts.for_tokenizers),
    ".model": (_load_sentencepiece, safe_cuts.for_sentencepiece),
}
