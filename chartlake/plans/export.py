"""CSV export plans that read their output back for round-trip validation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.jobs.export import export_table, export_tables
from chartlake.operators.sets import union_all
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import LayerReader
from chartlake.tables import WAREHOUSE_TABLES, TableSpec


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five warehouse tables to CSV, read them back and compute validation metrics.

    Returns one row per file with its header, row count, null count and total text length. Metrics
    that match the source table indicate that no value was split, trimmed or misread as null.
    """
    today = datetime.now(timezone.utc).date().isoformat()
    files = export_tables(
        LayerReader(spark, data_dir, "dw"), scratch_folder(spark, "export"), today
    )

    def compute_file_metrics(table_name: str) -> DataFrame:
        null_count_sql, text_length_sql = _null_count_and_text_length(
            WAREHOUSE_TABLES[table_name]
        )
        exported_df = files[table_name].read()
        return exported_df.select(
            F.lit(f"{table_name}.csv").alias("file_name"),
            F.lit(files[table_name].header()).alias("header"),
            F.count("*").alias("row_count"),
            F.expr(null_count_sql).alias("null_count"),
            F.expr(text_length_sql).alias("text_length"),
        )

    return union_all(map_concurrently(spark, compute_file_metrics, files))


def _null_count_and_text_length(spec: TableSpec) -> tuple[str, str]:
    string_columns = [
        field.name for field in spec.schema if field.dataType.typeName() == "string"
    ]
    null_count_sql = " + ".join(f"(count(*) - count({name}))" for name in spec.columns)
    text_length_sql = " + ".join(
        f"coalesce(sum(length({name})), 0)" for name in string_columns
    )
    return null_count_sql, text_length_sql


def _file_metrics_sql(table_name: str, spec: TableSpec) -> str:
    null_count_sql, text_length_sql = _null_count_and_text_length(spec)
    return f"""
        SELECT '{table_name}.csv' AS file_name,
            (SELECT string_agg(column_name, ',') FROM (DESCRIBE dw_{table_name})) AS header,
            count(*) AS row_count, {null_count_sql} AS null_count, ({text_length_sql})::BIGINT AS text_length
        FROM dw_{table_name}"""


EXPORT_SNAPSHOT_SQL = " UNION ALL ".join(
    _file_metrics_sql(name, spec) for name, spec in WAREHOUSE_TABLES.items()
)


def export_comments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse's comments as comments.csv, and read the file back.

    Comments are the hardest case for CSV: they hold quotes, commas, line breaks and outer spaces,
    and may be empty or null. The rows that come back equal the table's.
    """
    warehouse = LayerReader(spark, data_dir, "dw")
    return export_table(warehouse, "comments", scratch_folder(spark, "export")).read()


EXPORT_COMMENTS_CSV_SQL = "SELECT * FROM dw_comments"
