"""Separate unique rows from possible duplicates using a hash bitmap, without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeline.workspace import materialize

# Maximum bitmap size in 64-bit words. The false positive rate rises as the bitmap fills.
BITMAP_WORDS = 1 << 18


def build_duplicate_bitmap(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a bitmap with a bit set for each duplicated hash of `columns`. Runs eagerly and shuffles only hashes."""
    duplicate_hashes = (
        rows.groupBy(F.xxhash64(*columns).alias("hashed")).count().filter("count > 1")
    )
    bits = F.bit_or(_bit(F.col("hashed"))).alias("_bits")
    return materialize(
        duplicate_hashes.groupBy(_word(F.col("hashed")).alias("_word")).agg(bits)
    )


def with_possible_duplicate_flag(
    rows: DataFrame, columns: Sequence[str], bitmap: DataFrame
) -> DataFrame:
    """Add `may_repeat`, true if the hash of `columns` is set in `bitmap`. Allows false positives, not negatives."""
    key_hash = F.col("_hashed")
    joined = rows.withColumn("_hashed", F.xxhash64(*columns)).join(
        F.broadcast(bitmap), _word(key_hash) == F.col("_word"), "left"
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit(key_hash)) != 0
    return joined.select(*rows.columns, is_set.alias("may_repeat"))


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))


def _bit(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
