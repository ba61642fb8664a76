"""Reconcile tables from two layers by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from chartlake.operators.sets import union_all
from chartlake.tables import INGESTION_DATE


def compare_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Count unmatched, equal and differing keys between two named tables per ingestion date.

    A key is equal if both tables have the same set of `value_columns` tuples for it. It is counted
    under its latest date in the first table, falling back to the second. Rows with a null in the
    first key column are ignored. Union and aggregation avoid a join's fan-out on duplicate keys.
    """
    first, second = tables
    combined = union_all(
        df.select(
            *keys,
            *fingerprint(*value_columns),
            F.col(INGESTION_DATE).cast("date").alias(name),
        )
        for name, df in tables.items()
    )
    latest_dates = [F.max(name).alias(name) for name in tables]
    in_first = F.col(first).isNotNull()
    in_second = F.col(second).isNotNull()
    return (
        combined.dropna(subset=keys[:1])
        .groupBy(*keys, *FINGERPRINT_COLUMNS)
        .agg(*latest_dates)
        .withColumn("equal", in_first & in_second)
        .groupBy(*keys)
        .agg(*latest_dates, F.bool_and("equal").alias("equal"))
        .groupBy(F.coalesce(first, second).alias(INGESTION_DATE))
        .agg(
            F.count_if(~in_second).alias(f"only_{first}"),
            F.count_if(~in_first).alias(f"only_{second}"),
            F.count_if("equal").alias("equal_keys"),
            F.count_if(in_first & in_second & ~F.col("equal")).alias("different_keys"),
        )
        .withColumn(INGESTION_DATE, F.col(INGESTION_DATE).cast("string"))
    )
