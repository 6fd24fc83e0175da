"""Multi-index hashing to find all signatures within a small Hamming distance of each other.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). If
two signatures of ``m`` chunks differ in fewer than ``m * (e + 1)`` symbols, then by the pigeonhole
principle some chunk differs in at most ``e``. Each chunk gets a bucket key for every way of masking
``e`` of its symbols, so such a pair is guaranteed to share a key.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.frames import bounded_sample

# Number of signatures sampled to detect hot keys, which also bounds the number of hot keys.
_PROBED_SIGNATURES = 2048


@dataclass(frozen=True)
class MultiIndex:
    """A signature layout with one byte per symbol and at most seven symbols per chunk.

    The default radius is 63 of 192 symbols. MinHash signatures of sets with a similarity of
    exactly 0.8 exceed it about once in 100,000 pairs, and at 0.85 practically never.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return one (``id``, ``key``) row for every bucket key of each ``signature``."""
        width = self.chunk_symbols
        position_sets = combinations(range(width), self.chunk_errors)
        masks = [
            F.lit(~sum(0xFF << 8 * pos for pos in positions)).cast("long")
            for positions in position_sets
        ]
        chunk = F.substring("signature", F.col("number") * width + 1, width)
        return (
            signatures.withColumn("number", F.explode(F.lit(list(range(self.chunks)))))
            .select(
                "id", "number", F.conv(F.hex(chunk), 16, 10).cast("long").alias("chunk")
            )
            .withColumn("mask", F.explode(F.array(*masks)))
            .select("id", F.expr("xxhash64(number, mask, chunk & mask) AS key"))
        )

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return distinct (``hub``, ``id``) pairs of different ids that share a bucket key.

        For two ids within the radius, one is the other's hub or they have a common hub. A key's
        hub is its minimum id, so the output is linear in bucket size, and the many buckets of a
        cluster of similar signatures collapse into a few neighbourhoods. Keys that repeat in a
        small sample may be hot. They take their hub from the sample and are salted to avoid skew.
        """
        sample = bounded_sample(
            signatures.select("id", "signature"), ["id"], _PROBED_SIGNATURES
        )
        hot_keys = (
            self.keys(sample)
            .groupBy("key")
            .agg(F.min("id").alias("known_hub"), F.count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        salt = F.when(F.col("known_hub").isNotNull(), F.xxhash64("id")).otherwise(0)
        min_id = F.min("id").over(Window.partitionBy("key"))
        return (
            self.keys(signatures)
            .join(F.broadcast(hot_keys), "key", "left")
            .withColumn("key", F.col("key").bitwiseXOR(salt))
            .select(F.coalesce("known_hub", min_id).alias("hub"), "id")
            .filter("hub != id")
            .distinct()
        )
