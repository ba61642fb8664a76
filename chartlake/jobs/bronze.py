"""Land fetched responses in the raw store, and identify what still needs to be fetched."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.arguments import RunDates, check_run_dates
from chartlake.concurrency import run_concurrently
from chartlake.functions.nested import named_struct
from chartlake.functions.paths import BATCH_FOLDER, CATEGORY_FOLDER, file_stem
from chartlake.operators.calendar import date_array, collect_run_dates
from chartlake.operators.joins import find_missing_rows
from chartlake.operators.sets import difference
from chartlake.scratch import materialize, temporary_folder
from chartlake.sources.documents import (
    BATCH_COLUMNS,
    declared_fields,
    item_schema,
    parse_items,
    with_batch_columns,
)
from chartlake.sources.raw import RawFiles, RawStore
from chartlake.tables import GLOBAL_REGION_CODE


def land(
    responses: RawFiles, store: RawStore, run_dates: RunDates, late_files: bool = False
) -> None:
    """Land the region list, the category files and the batches for the given run dates.

    Landing is idempotent, and malformed responses are stored like any other. Files whose names
    match no known kind are logged.
    """
    _land_run_dates(responses, store, check_run_dates(run_dates), late_files)


def land_all(responses: RawFiles, store: RawStore, late_files: bool = False) -> None:
    """Land every run date found in `responses`. See `land`."""
    _land_run_dates(responses, store, None, late_files)


def _land_run_dates(
    responses: RawFiles,
    store: RawStore,
    run_dates: Sequence[str] | None,
    late_files: bool,
) -> None:
    run_concurrently(
        store.spark,
        lambda: land_region_list(responses, store),
        lambda: land_categories(responses, store),
        lambda: land_batches(responses, store, run_dates, late_files),
        lambda: responses.report_unmatched(run_dates),
    )


def land_region_list(responses: RawFiles, store: RawStore) -> None:
    """Store the earliest region list, replacing it only when a later version adds a region code."""

    def select_version(acc: Column, version: Column) -> Column:
        has_new_code = F.size(F.array_except(version["codes"], acc["codes"])) > 0
        return F.when(version["stored"] | has_new_code, version).otherwise(acc)

    fetched_df = responses.files("regions")
    versions_df = fetched_df.withColumn("stored", F.lit(False)).unionByName(
        store.files("regions").withColumn("stored", F.lit(True))
    )
    # The history is small: one short list of codes per fetch. The stored version takes precedence
    # over all earlier versions.
    landed_micros = F.unix_micros("landed_at")
    version = named_struct(
        landed=landed_micros, stored=F.col("stored"), codes=_parse_region_codes()
    )
    history = F.sort_array(F.collect_list(version))
    (selected,) = versions_df.select(
        F.aggregate(history, F.get(history, 0), select_version)
    ).first()
    if selected and not selected.stored:
        store.regions.write(
            fetched_df.filter(landed_micros == selected.landed), "overwrite"
        )


def land_categories(responses: RawFiles, store: RawStore) -> None:
    """Append the category files that are not yet in the raw store."""
    files_df = responses.files("categories")
    if store.categories.exists():
        files_df = find_missing_rows(files_df, store.categories.read(), ["path"])
    store.categories.write(files_df, "append")


def land_batches(
    responses: RawFiles,
    store: RawStore,
    run_dates: Sequence[str] | None,
    late_files: bool,
) -> None:
    """Land each batch (the files for one run date and region), skipping those already landed.

    A batch counts as landed once it has a video file. Until then, or whenever `late_files` is set,
    its missing files are appended. The append is atomic, so an interrupted run cannot leave a
    partial batch that the next run would skip.
    """
    snapshot = store.batches.snapshot()
    files_df = with_batch_columns(responses.batch_files(run_dates))
    if not snapshot.exists:
        snapshot.append(files_df)
        return
    with temporary_folder(store.spark, "landing") as scratch:
        # Materialize the keys so that Spark knows they are small and avoids shuffling file bodies.
        existing_df = snapshot.read(run_dates).select("path", "kind", *BATCH_COLUMNS)
        video_files_df = existing_df.filter(
            (F.col("kind") == "videos") & F.lit(not late_files)
        )
        landed_batches_df = materialize(
            video_files_df.select(*BATCH_COLUMNS).distinct(), scratch
        )
        existing_paths_df = materialize(
            find_missing_rows(existing_df, landed_batches_df, BATCH_COLUMNS).select(
                "path"
            ),
            scratch,
        )
        snapshot.append(
            find_missing_rows(
                find_missing_rows(files_df, landed_batches_df, BATCH_COLUMNS),
                existing_paths_df,
                ["path"],
            )
        )


def get_latest_region_list(region_files_df: DataFrame) -> DataFrame:
    """Return the most recently landed version of the region list."""
    return region_files_df.select(F.max_by("body", "landed_at").alias("body"))


def region_list_changes(region_files_df: DataFrame) -> DataFrame:
    """Return the region codes added or dropped between consecutive versions of the region list."""
    codes = F.col("codes")
    version_window = Window.partitionBy("path").orderBy("landed_at")
    changes = F.create_map(
        F.lit("added"),
        F.array_except(codes, "before"),
        F.lit("dropped"),
        F.array_except("before", codes),
    )
    return (
        region_files_df.select(
            "path", "landed_at", _parse_region_codes().alias("codes")
        )
        .withColumn("before", F.coalesce(F.lag(codes).over(version_window), F.array()))
        .select("landed_at", F.explode(changes).alias("change_kind", "changed"))
        .select("landed_at", F.explode("changed").alias("region_code"), "change_kind")
    )


def missing_category_files(
    region_files_df: DataFrame, category_files_df: DataFrame
) -> DataFrame:
    """Return the regions in the latest list that have no category file, with the expected path."""
    expected_df = get_latest_region_list(region_files_df).select(
        F.explode(_parse_region_codes()).alias("region_code")
    )
    landed_df = category_files_df.select(file_stem(F.col("path")).alias("region_code"))
    return difference(expected_df, landed_df).withColumn(
        "path", F.format_string(f"{CATEGORY_FOLDER}/%s.json", "region_code")
    )


def pending_chart_batches(
    region_files_df: DataFrame, video_files_df: DataFrame
) -> DataFrame:
    """Return the chart batches (global or for a listed region) missing from each started run."""
    landed_df = with_batch_columns(video_files_df).select(*BATCH_COLUMNS)
    region_codes = F.array_append(_parse_region_codes(), GLOBAL_REGION_CODE)
    expected_df = (
        get_latest_region_list(region_files_df)
        .select(F.explode(region_codes).alias("region_code"))
        .withColumn(
            "run_date", F.explode(date_array(collect_run_dates(landed_df, "run_date")))
        )
    )
    return difference(expected_df.select(*BATCH_COLUMNS), landed_df).withColumn(
        "folder", F.concat_ws("/", F.lit(BATCH_FOLDER), *BATCH_COLUMNS)
    )


def _parse_region_codes() -> Column:
    """Return the distinct codes in a region list's `body`, or an empty array if it is malformed."""
    items = parse_items(
        F.col("body"), item_schema(declared_fields("regions", ["id"]).values())
    )
    return F.coalesce(F.array_distinct(F.array_compact(items["id"])), F.array())
