"""Backfill the lake's videos table with raw fields that the declared schema omits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from chartlake.arguments import check_choice, check_identifier
from chartlake.functions.numbers import whole_number
from chartlake.jobs.silver import most_viewed_first
from chartlake.operators.joins import lookup
from chartlake.operators.ranking import first_row_per_group
from chartlake.sources.documents import (
    Field,
    declared_fields,
    read_fields,
    with_batch_columns,
)
from chartlake.sources.lake import Lake
from chartlake.sources.raw import RawFiles
from chartlake.tables import CHART_ENTRY_KEY, INGESTION_DATE, LAKE_VIDEOS

SOURCE_PATH = "source_path"

# Maps each column type to a regex for the variant types that Spark infers for such JSON values.
_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": r"BIGINT|DOUBLE|DECIMAL\(.*\)",
}


def parse_field(spec: str) -> Field:
    """Parse a `<dotted path>:<type>` field spec. The type is optional and defaults to string."""
    path, _, data_type = spec.partition(":")
    return Field(path, DataType.fromDDL(data_type or "string"))


def backfill_videos(raw: RawFiles, lake: Lake, fields: Mapping[str, Field]) -> None:
    """Add a column for each of `fields`, plus `source_path`, in a single commit.

    Values come from the raw item that a merge would keep for the row's video, region and run date.
    A value is null if no item matches, or if the field is missing or has a different type. No rows
    are added or dropped and no other column changes, so the backfill is idempotent.

    Later merges preserve these values and leave them null on new rows until the next backfill.
    """
    _check_fields(fields)
    snapshot = lake.table("videos").snapshot()
    videos_df = snapshot.read().drop(*fields, SOURCE_PATH)
    backfill_df = _extract_deduplicated_items(
        raw.files("videos", _get_common_run_dates(raw, snapshot.partitions)), fields
    )
    snapshot.overwrite(
        lookup(videos_df, backfill_df, CHART_ENTRY_KEY).select(
            *videos_df.columns, *fields, SOURCE_PATH
        )
    )


def _get_common_run_dates(raw: RawFiles, dates: list[str]) -> list[str]:
    return sorted(set(dates) & set(raw.run_dates()))


def _check_fields(fields: Mapping[str, Field]) -> None:
    paths = [
        field.path for field in declared_fields("videos", ["id", "view_count"]).values()
    ]
    for name, field in fields.items():
        if check_identifier("column", name).lower() in (
            *LAKE_VIDEOS.columns,
            SOURCE_PATH,
        ):
            raise ValueError(f"the column {name} cannot be backfilled")
        for segment in field.path.split("."):
            check_identifier("field", segment)
        if any(
            all(map(str.__eq__, field.path.split("."), path.split(".")))
            for path in paths
        ):
            raise ValueError(f"the field {field.path} overlaps another that is read")
        paths.append(field.path)


def _extract_deduplicated_items(
    files_df: DataFrame, fields: Mapping[str, Field]
) -> DataFrame:
    """Extract `fields` from raw video files, keeping one row per chart entry.

    Fields are read as variants, so a type mismatch in one value does not affect the others.
    """
    variant_fields = {
        f"json_{name}": Field(field.path, VariantType())
        for name, field in fields.items()
    }
    dedup_fields = declared_fields("videos", ["id", "view_count"])
    items_df = read_fields(with_batch_columns(files_df), dedup_fields | variant_fields)
    typed_columns = (
        _strict_cast(F.col(f"json_{name}"), f.type).alias(name)
        for name, f in fields.items()
    )
    typed_df = items_df.dropna(subset=["id"]).select(
        F.col("id").alias("video_id"),
        "region_code",
        F.col("run_date").alias(INGESTION_DATE),
        whole_number(F.col("view_count")).alias("view_count"),
        "path",
        "position",
        F.struct(*typed_columns, F.col("path").alias(SOURCE_PATH)).alias("added"),
    )
    return first_row_per_group(typed_df, CHART_ENTRY_KEY, most_viewed_first()).select(
        *CHART_ENTRY_KEY, "added.*"
    )


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type` if its JSON type matches, and return null otherwise.

    A plain cast would coerce mismatched types, such as 1 to "1".
    """
    if not isinstance(data_type, ArrayType):
        type_name = check_choice("field type", data_type.simpleString(), _JSON_TYPES)
        type_matches = F.schema_of_variant(value).rlike(f"^({_JSON_TYPES[type_name]})$")
        return F.when(type_matches, F.try_variant_get(value, "$", type_name))

    def cast_element(item: Column) -> Column:
        return _strict_cast(item, data_type.elementType)

    def type_matches(item: Column) -> Column:
        return item.isNull() | F.is_variant_null(item) | cast_element(item).isNotNull()

    items = F.try_variant_get(value, "$", "array<variant>")
    return F.when(F.forall(items, type_matches), F.transform(items, cast_element))
