"""Detect hot keys that cause data skew, and salt them to spread their rows across tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.sizes import fits_broadcast

SALT = "_salt"
MIN_HOT_ROWS = 1000

# Shard keys across several sketches so that no single task has to merge all the partial sketches.
_SKETCHES = 64
_NAMED_PER_SKETCH = 32
_TRACKED_PER_SKETCH = 256
# `xxhash64` skips nulls, so an all-null key hashes to the seed.
_HASH_OF_NULL = 42


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `keys`. `pieces` maps each key hash to its number of salt buckets."""

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan of the key columns, unless `df` is small enough to broadcast.

        A salt bucket is about half the size of an average shuffle partition, which limits the total
        to a few buckets per partition. Only fixed-size sketches are shuffled.
        """
        if fits_broadcast(df):
            return cls(keys, {})
        top_k = F.expr(f"approx_top_k(key, {_NAMED_PER_SKETCH}, {_TRACKED_PER_SKETCH})")
        sketches = (
            df.select(F.xxhash64(*keys).alias("key"))
            .groupBy(F.pmod("key", F.lit(_SKETCHES)))
            .agg(F.count("*").alias("total"), top_k.alias("frequent"))
            .collect()
        )
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_size = max(
            sum(sketch.total for sketch in sketches) / (2 * partitions), MIN_HOT_ROWS
        )
        counts = (entry for sketch in sketches for entry in sketch.frequent)
        return cls(
            keys,
            {key: math.ceil(n / bucket_size) for key, n in counts if n > bucket_size},
        )

    @classmethod
    def only_null(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Treat the all-null key as the only hot key, without scanning the data."""
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(keys, {_HASH_OF_NULL: partitions})

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        """A predicate matching rows with a hot key. Like salting, it needs at least one hot key."""
        hashes = ", ".join(f"{key}L" for key in self.pieces)
        return F.expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a `SALT` column that assigns each row to one of its key's salt buckets.

        The salt is derived from the row's values and input partition ID, so even exact duplicates
        are spread out, and a retried task assigns each row the same salt.
        """
        hashable_cols = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        bucket = F.pmod(
            F.hash(F.spark_partition_id(), *hashable_cols), self._piece_count
        )
        return df.withColumn(SALT, F.when(self.is_hot, bucket).otherwise(0))

    def repeat(self, other: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per `SALT` value of that key."""
        max_salt = F.when(self.is_hot, self._piece_count - 1).otherwise(0)
        return other.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    @property
    def _piece_count(self) -> Column:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.pieces.items())
        return F.expr(f"map({entries})")[F.xxhash64(*self.keys)]
