"""A distributed Bloom filter, stored as a table so that no single machine has to hold it.

It is a split-block filter: a key hashes to one block and sets one bit in each of the block's eight
words. It is built with a grouped aggregation and probed with a join. It uses under three bytes per
key and has a false positive rate of about 0.1%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_SCHEMA = "block bigint, words array<bigint>, blocks bigint"

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 28


def _block_index(key_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_blocks))


def _bit_masks(key_col: str) -> list[Column]:
    """Return one single-bit mask per word, each chosen by six bits of a second hash."""
    key_hash = F.xxhash64(key_col, F.lit(1))
    return [
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), shifted.bitwiseAND(63).cast("int")
        )
        for shifted in (F.shiftright(key_hash, 6 * i) for i in range(_WORDS_PER_BLOCK))
    ]


def build_bloom_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter over ``key_col`` as a DataFrame matching ``BLOOM_FILTER_SCHEMA``."""
    num_blocks = df.count() // _KEYS_PER_BLOCK + 1
    return df.groupBy(_block_index(key_col, num_blocks).alias("block")).agg(
        F.array(*map(F.bit_or, _bit_masks(key_col))).alias("words"),
        F.lit(num_blocks).cast("bigint").alias("blocks"),
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the filter might contain the key, false if definitely not."""
    first_block = bloom_filter.select("blocks").first()
    num_blocks = first_block[0] if first_block else 1
    masked_words = F.zip_with(
        "words", F.array(*_bit_masks(key_col)), lambda word, mask: word.bitwiseAND(mask)
    )
    might_contain = F.coalesce(~F.array_contains(masked_words, 0), F.lit(False))
    probes = df.withColumn("block", _block_index(key_col, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return probes.select(*df.columns, might_contain.alias(output_col))
