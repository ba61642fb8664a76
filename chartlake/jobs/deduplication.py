"""Remove duplicate and null-key rows from the warehouse so that key constraints can be enforced."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.functions.nested import named_struct
from chartlake.operators.joins import lookup
from chartlake.operators.merge import has_key
from chartlake.operators.ranking import first_row_per_group, ascending_nulls_last
from chartlake.operators.sets import union_all
from chartlake.scratch import materialize, materialize_with_metric, temporary_folder
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.sources.warehouse import Warehouse
from chartlake.tables import INGESTION_TIME, INGESTION_DATE, WAREHOUSE_KEYS

# Maps each removal reason to the summary column that counts it.
REMOVAL_REASONS = {"null_key": "null_keys", "copy": "copies", "conflict": "conflicts"}


@dataclass(frozen=True)
class _FlaggedRows:
    """A table's `rows`, flagged with a removal `reason` (null if kept), and aggregate `totals`."""

    rows: DataFrame
    totals: Row

    @property
    def kept(self) -> DataFrame:
        return self.rows.filter("reason IS NULL")

    @property
    def loses_rows(self) -> bool:
        return any(self.totals[metric] for metric in REMOVAL_REASONS.values())


def deduplicate(warehouse: Warehouse, quarantine: Location) -> DataFrame:
    """Deduplicate each warehouse table by key, and return one summary row per table.

    The earliest loaded row is kept, with ties broken by ascending column values. Removed rows are
    written under `quarantine` with their `table_name` and `reason`. Videos that reference a removed
    category are remapped to the surviving row's key, or to null if there is none.

    Rows are quarantined before any table is overwritten, and categories are overwritten last. An
    interrupted run therefore loses no rows, preserves referential integrity and can be rerun.
    """
    warehouse.require_tables()
    spark = warehouse.spark
    table_names = list(WAREHOUSE_KEYS)
    with temporary_folder(spark, "deduplication") as scratch:
        flagged = dict(
            zip(
                table_names,
                map_concurrently(
                    spark,
                    lambda name: _flag_rows_for_removal(warehouse, name, scratch),
                    table_names,
                ),
            )
        )
        cleaned = {
            name: table.kept for name, table in flagged.items() if table.loses_rows
        }
        if "categories" in cleaned and warehouse.assigns_keys:
            raise ValueError(
                "categories cannot be rewritten where the database assigns their keys"
            )
        map_concurrently(
            spark,
            lambda name: _quarantine_rows(flagged[name], name, quarantine),
            cleaned,
        )

        videos_df, remapped_count = _remap_category_keys(
            flagged["videos"].kept, flagged["categories"].rows, scratch
        )
        if remapped_count:
            cleaned["videos"] = videos_df
        for phase in (cleaned.keys() - {"categories"}, cleaned.keys() & {"categories"}):
            map_concurrently(
                spark,
                lambda name: warehouse.write(name, cleaned[name], "overwrite"),
                phase,
            )
    return union_all(
        _build_summary(
            warehouse.read(name),
            name,
            table.totals,
            remapped_count if name == "videos" else 0,
        )
        for name, table in flagged.items()
    )


def get_quarantine_table(quarantine: Location, name: str) -> SnapshotTable:
    """Return a table's quarantine table, partitioned by `state` (the source table's checksum)."""
    return SnapshotTable(quarantine / name, ["state"])


def _flag_rows_for_removal(
    warehouse: Warehouse, name: str, scratch: Location
) -> _FlaggedRows:
    df = warehouse.read(name)
    keys = WAREHOUSE_KEYS[name]
    row_struct = F.struct(*df.columns)
    indexed_df = materialize(
        df.withColumn("row_id", F.monotonically_increasing_id()), scratch
    )
    load_order = [
        column for column in (INGESTION_DATE, INGESTION_TIME) if column in df.columns
    ]
    survivors_df = first_row_per_group(
        indexed_df.filter(has_key(keys)),
        keys,
        ascending_nulls_last(*load_order, *df.columns, "row_id"),
    ).select(*keys, F.col("row_id").alias("winner_id"), row_struct.alias("winner"))
    reason = (
        F.when(F.col("winner_id").isNull(), "null_key")
        .when(F.col("winner_id") == F.col("row_id"), None)
        .when(F.col("winner") == row_struct, "copy")
        .otherwise("conflict")
    )
    totals = named_struct(
        rows_before=F.count("*"),
        **{
            metric: F.count_if(F.col("reason") == code)
            for code, metric in REMOVAL_REASONS.items()
        },
        state=F.sum(F.xxhash64(row_struct).cast("decimal(20)")),
    )
    with_reason_df = lookup(indexed_df, survivors_df, keys).withColumn("reason", reason)
    successor_columns = (
        [F.col("winner.category_key").alias("successor")]
        if name == "categories"
        else []
    )
    flagged_df = with_reason_df.select(*df.columns, "reason", *successor_columns)
    return _FlaggedRows(*materialize_with_metric(flagged_df, totals, scratch))


def _quarantine_rows(flagged: _FlaggedRows, name: str, quarantine: Location) -> None:
    """Write the rows flagged for removal to the quarantine table.

    If the source table is unchanged, a rerun overwrites the interrupted run's partition.
    """
    checksum = f"hash{flagged.totals.state}"
    removed_df = flagged.rows.filter("reason IS NOT NULL").withColumns(
        {"table_name": F.lit(name), "state": F.lit(checksum)}
    )
    get_quarantine_table(quarantine, name).snapshot().replace_partitions(
        [checksum], removed_df
    )


def _remap_category_keys(
    videos_df: DataFrame, categories_df: DataFrame, scratch: Location
) -> tuple[DataFrame, int]:
    """Return the videos remapped to surviving category keys, and the number of rows remapped."""
    key_mapping_df = (
        categories_df.groupBy("category_key")
        .agg(
            F.bool_and(F.col("reason").isNotNull()).alias("moves"),
            F.min("successor").alias("to"),
        )
        .filter("moves")
    )
    remapped_key = F.when(F.col("moves"), F.col("to")).otherwise(F.col("category_key"))
    remapped_df = lookup(videos_df, key_mapping_df, ["category_key"]).withColumn(
        "category_key", remapped_key
    )
    return materialize_with_metric(remapped_df, F.count("moves"), scratch)


def _build_summary(
    df: DataFrame, name: str, totals: Row, remapped_count: int
) -> DataFrame:
    like_count = (
        F.col("like_count")
        if "like_count" in df.columns
        else F.lit(None).cast("bigint")
    )
    pre_dedup_metrics = ["rows_before", *REMOVAL_REASONS.values()]
    return df.select(
        F.lit(name).alias("table_name"),
        *(
            F.lit(totals[metric]).cast("bigint").alias(metric)
            for metric in pre_dedup_metrics
        ),
        F.count("*").alias("rows_after"),
        F.lit(remapped_count).cast("bigint").alias("repointed"),
        F.sum(like_count).alias("like_sum"),
    )
