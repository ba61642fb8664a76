"""Shared helpers for plans that write data: working copies of tables and table summaries.

Plans never modify their data directory. Jobs write to new tables in the shared scratch directory,
and the plan returns the data written there.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.sets import union_all
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import LayerReader
from chartlake.sources.lake import Lake
from chartlake.sources.warehouse import BranchWarehouse, Warehouse
from chartlake.tables import INGESTION_DATE, WAREHOUSE_TABLES

# Scheduled start of the weekly run, used as a fixed ingestion time to keep plans deterministic.
RUN_TIME_OF_DAY = "02:30:00"

LAKE_ID_COLUMNS = {
    "regions": "region_code",
    "categories": "category_id",
    "videos": "video_id",
    "comments": "comment_id",
}
WAREHOUSE_ID_COLUMNS = {
    **LAKE_ID_COLUMNS,
    "categories": "category_key",
    "video_stats": "video_id",
}


def create_lake_copy(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake with the given tables from the data directory (all by default)."""
    lake = Lake(scratch_folder(spark, "lake"))
    LayerReader(spark, data_dir, "lake").restore(lake, *table_names)
    return lake


def create_warehouse_branch(
    spark: SparkSession, data_dir: str, *table_names: str
) -> BranchWarehouse:
    """Create a warehouse branch from the given tables in the data directory (all by default)."""
    reader = LayerReader(spark, data_dir, "dw")
    base_tables = {name: reader.read(name) for name in table_names or WAREHOUSE_TABLES}
    return BranchWarehouse(scratch_folder(spark, "warehouse"), base_tables)


def union_rows_with_ids(
    tables: Mapping[str, DataFrame],
    id_columns: Mapping[str, str],
    by_date: Collection[str] = (),
) -> DataFrame:
    """Union the `id`, `likes` and category `key` of all rows with a non-null id.

    Rows are labelled with their table name. Tables in `by_date` keep their ingestion date; the
    others use 'all'.
    """
    combined_df = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            INGESTION_DATE if name in by_date else f"'all' AS {INGESTION_DATE}",
            f"string({id_columns[name]}) AS id",
            f"bigint({'like_count' if 'like_count' in df.columns else 'NULL'}) AS likes",
            f"bigint({'category_key' if 'category_key' in df.columns else 'NULL'}) AS key",
        )
        for name, df in tables.items()
    )
    return combined_df.dropna(subset=["id"])


def summarise_tables(
    tables: Mapping[str, DataFrame],
    id_columns: Mapping[str, str],
    by_date: Collection[str],
) -> DataFrame:
    """Count rows and distinct ids and sum likes per table and date of `union_rows_with_ids`."""
    return (
        union_rows_with_ids(tables, id_columns, by_date)
        .groupBy("table_name", INGESTION_DATE)
        .agg(*_totals())
    )


def summarise_layers(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return the `summarise_tables` metrics and the non-null category key count for both layers."""
    layers = {
        "lake": (lake, LAKE_ID_COLUMNS),
        "warehouse": (warehouse, WAREHOUSE_ID_COLUMNS),
    }
    layer_dfs = []
    for layer, (reader, id_columns) in layers.items():
        if tables := {
            name: reader.read(name) for name in id_columns if reader.exists(name)
        }:
            dated_tables = [
                name for name, df in tables.items() if INGESTION_DATE in df.columns
            ]
            layer_dfs.append(
                union_rows_with_ids(tables, id_columns, dated_tables).withColumn(
                    "layer", F.lit(layer)
                )
            )
    grouped = union_all(layer_dfs).groupBy("layer", "table_name", INGESTION_DATE)
    return grouped.agg(*_totals(), F.count("key").alias("keyed_count"))


def _totals() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.sum("likes").alias("like_sum"),
    ]
