"""Detect schema drift in raw items, including fields that the declared schemas drop."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from chartlake.functions.nested import named_struct
from chartlake.functions.paths import run_date_folder
from chartlake.operators.sets import union_all
from chartlake.operators.sizes import repartition_for_parsing
from chartlake.scratch import materialize_with_metric
from chartlake.sources.documents import declared_fields, parse_items

_LEVELS_PER_PASS = 5


def detect_schema_drift(files: DataFrame, kind: str = "videos") -> DataFrame:
    """Return each dotted leaf path with its item count and first and last run dates.

    Arrays and declared maps count as leaves; nulls and other empty objects do not. Items are
    flattened level by level to any depth. After each pass, items with the same run date and
    structure are aggregated to minimise shuffle and storage.
    """
    declared = declared_fields(kind).values()
    map_paths = [
        f".{field.path}" for field in declared if isinstance(field.type, MapType)
    ]
    items = repartition_for_parsing(files).select(
        run_date_folder(F.col("path")).alias("run_date"),
        F.explode(parse_items(F.col("body"), VariantType())).alias("item"),
    )
    root_entries = F.array(
        named_struct(path=F.lit(""), inside=_variant_to_map(F.col("item")))
    )
    pending = items.select(
        "run_date", F.lit(1).alias("items"), root_entries.alias("entries")
    )
    flattened = []
    has_nested = F.exists("entries", lambda entry: entry.inside.isNotNull())
    while True:
        expanded, any_nested = materialize_with_metric(
            _expand_field_paths(pending, map_paths), F.bool_or(has_nested)
        )
        flattened.append(expanded.filter(~has_nested))
        if not any_nested:
            break
        pending = expanded.filter(has_nested).withColumn(
            "entries", F.transform("entries", _parse_nested_entry)
        )
    return (
        union_all(flattened)
        .select(
            "*",
            F.explode(F.array_remove(F.array_distinct("entries.path"), "")).alias(
                "path"
            ),
        )
        .groupBy(F.substr("path", F.lit(2)).alias("field_path"))
        .agg(
            F.sum("items").alias("item_count"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
        )
        .withColumn(
            "declared", F.col("field_path").isin([field.path for field in declared])
        )
        .select("field_path", "declared", "item_count", "first_date", "last_date")
    )


def _expand_field_paths(items: DataFrame, map_paths: Collection[str]) -> DataFrame:
    """Flatten up to `_LEVELS_PER_PASS` levels of nesting.

    Each entry has a `path`. For an object that is not yet expanded, `inside` holds its members.
    """

    def expand_entry(entry: Column) -> Column:
        def build_child_entry(member: Column) -> Column:
            path = F.concat_ws(".", entry.path, member.key)
            return named_struct(
                path=path,
                inside=F.when(~path.isin(map_paths), _variant_to_map(member.value)),
            )

        def has_value(member: Column) -> Column:
            return member.value.isNotNull() & ~F.is_variant_null(member.value)

        children = F.transform(
            F.filter(F.map_entries(entry.inside), has_value), build_child_entry
        )
        return F.coalesce(children, F.array(entry))

    entries = F.col("entries")
    for _ in range(_LEVELS_PER_PASS):
        entries = F.flatten(F.transform(entries, expand_entry))
    as_json = F.transform(
        entries, lambda entry: entry.withField("inside", F.to_json(entry.inside))
    )
    return items.groupBy("run_date", as_json.alias("entries")).agg(
        F.sum("items").alias("items")
    )


def _variant_to_map(value: Column) -> Column:
    """Convert a variant to a map of its members, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def _parse_nested_entry(entry: Column) -> Column:
    return entry.withField("inside", _variant_to_map(F.parse_json(entry.inside)))
