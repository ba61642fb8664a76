"""Bronze-layer plans for ingesting raw files and identifying pending fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.paths import file_stem
from chartlake.jobs import bronze
from chartlake.operators.sets import union_all
from chartlake.plans.sql_parts import BATCH_FILES_SQL, NEWEST_LIST_SQL, items_sql
from chartlake.quality.raw import batch_inventory
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import raw_files, read_table, read_tables
from chartlake.sources.documents import BATCH_COLUMNS, BATCH_KINDS, with_batch_columns
from chartlake.sources.raw import RawStore, filter_by_kind
from chartlake.sources.raw_folder import RawFolder


def bronze_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into an empty raw store and return each file's size and checksum.

    The checksums verify that responses are stored byte for byte, even when malformed. Only one
    version of the region list is retained, so there is one row per path.
    """
    responses = raw_files(spark, data_dir)
    store = RawStore(scratch_folder(spark, "raw"))
    bronze.land_all(responses, store)
    stored_files_df = union_all(
        [
            with_batch_columns(store.batch_files()),
            store.files("regions").withColumn("kind", F.lit("regions")),
            store.files("categories").withColumns(
                {"kind": F.lit("categories"), "region_code": file_stem(F.col("path"))}
            ),
        ]
    )
    return stored_files_df.select(
        "path",
        "kind",
        *BATCH_COLUMNS,
        F.octet_length("body").cast("bigint").alias("byte_count"),
        F.sha2("body", 256).alias("body_sha256"),
    )


KEPT_REGION_LIST_SQL = f"""(
WITH RECURSIVE versions AS (
    SELECT row_number() OVER (ORDER BY landed_at) AS n, path, landed_at, body,
        (SELECT coalesce(list(item->>'id') FILTER ((item->>'id') IS NOT NULL), [])
         FROM {items_sql("region_files")} i WHERE i.landed_at = f.landed_at) AS codes
    FROM region_files f
), kept AS (
    SELECT n, n AS kept_n, codes FROM versions WHERE n = 1
    UNION ALL
    SELECT v.n, if(list_has_all(k.codes, v.codes), k.kept_n, v.n),
        if(list_has_all(k.codes, v.codes), k.codes, v.codes)
    FROM kept k JOIN versions v ON v.n = k.n + 1
)
SELECT path, landed_at, body FROM versions WHERE n = (SELECT max(kept_n) FROM kept))"""

BRONZE_LAND_FILES_SQL = f"""
WITH stored AS (
    SELECT path, kind, run_date, region_code, body FROM {BATCH_FILES_SQL}
    UNION ALL
    SELECT path, 'categories', NULL, split_part(split_part(path, '/', 3), '.', 1), body
    FROM category_files
    UNION ALL
    SELECT path, 'regions', NULL, NULL, body FROM {KEPT_REGION_LIST_SQL}
)
SELECT * EXCLUDE (body), strlen(body) AS byte_count, sha256(body) AS body_sha256 FROM stored
"""


def scan_raw_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the video and comment files to a directory tree, then scan it and count the items.

    This exercises the ingestion path used when a fetcher writes plain JSON files. Returns one row
    per kind, run date and region that has items. Dates and regions are parsed from the directory
    names, and unreadable files are skipped.
    """
    raw_folder = RawFolder(scratch_folder(spark, "tree"))
    raw_folder.store(raw_files(spark, data_dir, *BATCH_KINDS).batch_files())
    files_df = raw_folder.batch_files(raw_folder.run_dates())
    return union_all(
        batch_inventory(filter_by_kind(files_df, kind), kind) for kind in BATCH_KINDS
    )


SCAN_RAW_FOLDERS_SQL = f"""
SELECT kind, run_date, region_code, count(DISTINCT path) AS file_count, count(*) AS item_count,
    count(DISTINCT if(kind = 'videos', item->>'id', item->>'$.snippet.topLevelComment.id'))
        AS id_count
FROM (SELECT kind, run_date, region_code, path, unnest(items) AS item FROM {BATCH_FILES_SQL})
GROUP BY ALL
"""


def region_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region codes added or dropped in each version of the region list.

    An added code needs its own category file and chart; a dropped code explains why a chart stops
    updating. All codes in the first version count as added. Region name changes are ignored.
    """
    return bronze.region_list_changes(read_table(spark, data_dir, "region_files"))


REGION_LIST_CHANGES_SQL = f"""
WITH codes AS (
    SELECT DISTINCT landed_at, item->>'id' AS region_code FROM {items_sql("region_files")}
    WHERE (item->>'id') IS NOT NULL
), inherited AS (
    SELECT next_at AS landed_at, region_code FROM codes
    JOIN (SELECT landed_at, lead(landed_at) OVER (ORDER BY landed_at) AS next_at FROM region_files)
        USING (landed_at)
    WHERE next_at IS NOT NULL
)
SELECT *, 'added' AS change_kind FROM (FROM codes EXCEPT FROM inherited)
UNION ALL SELECT *, 'dropped' FROM (FROM inherited EXCEPT FROM codes)
"""

_LISTED_CODES_SQL = f"""
    SELECT item->>'id' AS region_code FROM {items_sql(NEWEST_LIST_SQL)}
    WHERE (item->>'id') IS NOT NULL"""


def missing_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions whose category file has not been fetched yet.

    Each row holds a code from the latest region list and the expected file path. An existing file
    counts as fetched even if it is malformed.
    """
    tables = read_tables(spark, data_dir, "region_files", "category_files")
    return bronze.missing_category_files(*tables)


MISSING_CATEGORY_FILES_SQL = f"""
SELECT region_code, 'util/categories/' || region_code || '.json' AS path
FROM ({_LISTED_CODES_SQL}
    EXCEPT SELECT split_part(split_part(path, '/', 3), '.', 1) FROM category_files)
"""


def pending_chart_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run dates and regions with no ingested chart, so a restarted fetch can resume.

    Every started run is expected to produce the global chart and one chart per region in the latest
    region list. A chart counts as ingested once any page exists, regardless of its content.
    """
    tables = read_tables(spark, data_dir, "region_files", "video_files")
    return bronze.pending_chart_batches(*tables)


PENDING_CHART_BATCHES_SQL = f"""
WITH landed AS (
    SELECT split_part(path, '/', 2) AS run_date, split_part(path, '/', 3) AS region_code
    FROM video_files
), expected AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM landed)) AS run_date, region_code
    FROM ({_LISTED_CODES_SQL} UNION SELECT 'GL')
)
SELECT *, 'raw/' || run_date || '/' || region_code AS folder FROM (FROM expected EXCEPT FROM landed)
"""
