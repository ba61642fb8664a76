"""A distributed Bloom filter, stored as a DataFrame so it never has to fit on one machine.

This is a split-block filter (Putze et al., 2007). Each key hashes to one row, a block of eight
64-bit words, and sets one bit in each word. The filter is built with a `bit_or` aggregation and
probed with a join on the block index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_bloom_filter(df: DataFrame, key: str, bits_per_key: int = 12) -> DataFrame:
    """Build a Bloom filter of the non-null keys. The default false positive rate is about 0.4%."""
    keys = df.select(key).dropna()
    block_count = keys.count() * bits_per_key // _BLOCK_BITS + 1
    return keys.groupBy(_block_index(key, block_count).alias("block")).agg(
        F.lit(block_count).cast("bigint").alias("block_count"),
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()),
    )


def screen(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: true if the key might be in the filter, false if it definitely is not."""
    first_block = bloom_filter.select("block_count").first()
    probe_df = df.withColumn(
        "block", _block_index(key, first_block.block_count if first_block else 1)
    )
    bits_set = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
    ]
    return lookup(probe_df, bloom_filter, ["block"]).select(
        *df.columns, F.least(*bits_set).eqNullSafe(True).alias(output_col)
    )


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, using six bits of a second hash per word."""
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * index}) & 63))"
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
