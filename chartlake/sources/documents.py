"""Declared schemas and parsers for the raw JSON documents.

A document is one JSON object whose `items` array holds the payload. Schemas are never inferred:
undeclared fields are skipped, and callers can choose to parse only the fields they need.
"""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from chartlake.arguments import check_choice
from chartlake.functions.nested import evaluate_once
from chartlake.functions.paths import region_folder, run_date_folder
from chartlake.operators.sizes import repartition_for_parsing


@dataclass(frozen=True)
class Field:
    """The path and type of an item field. `required` is audited but not enforced on read."""

    path: str
    type: DataType = StringType()
    required: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition(".")[2]


# Timestamps are read as strings and converted later, so a malformed one cannot affect other fields.
DECLARED_FIELDS = {
    "regions": {
        "id": Field("id"),
        "region_code": Field("snippet.gl", required=True),
        "region_name": Field("snippet.name", required=True),
    },
    "categories": {
        "id": Field("id", required=True),
        "category_title": Field("snippet.title", required=True),
    },
    "videos": {
        "id": Field("id", required=True),
        "category_id": Field("snippet.categoryId", required=True),
        "published_at": Field("snippet.publishedAt", required=True),
        "channel_id": Field("snippet.channelId", required=True),
        "video_title": Field("snippet.title", required=True),
        "channel_name": Field("snippet.channelTitle", required=True),
        "default_language": Field("snippet.defaultLanguage", required=True),
        "live_broadcast_content": Field("snippet.liveBroadcastContent"),
        "default_audio_language": Field("snippet.defaultAudioLanguage"),
        "duration": Field("contentDetails.duration", required=True),
        "content_definition": Field("contentDetails.definition", required=True),
        "blocked": Field(
            "contentDetails.regionRestriction.blocked", ArrayType(StringType())
        ),
        "ratings": Field(
            "contentDetails.contentRating", MapType(StringType(), StringType())
        ),
        "content_made_for_kids": Field("status.madeForKids", BooleanType()),
        "view_count": Field("statistics.viewCount", required=True),
        "like_count": Field("statistics.likeCount", required=True),
        "comment_count": Field("statistics.commentCount", required=True),
        "paid_product_placement": Field(
            "paidProductPlacementDetails.hasPaidProductPlacement", BooleanType()
        ),
    },
    "comments": {
        "id": Field("snippet.topLevelComment.id", required=True),
        "author": Field(
            "snippet.topLevelComment.snippet.authorDisplayName", required=True
        ),
        "channel_id": Field("snippet.topLevelComment.snippet.channelId", required=True),
        "text": Field("snippet.topLevelComment.snippet.textOriginal", required=True),
        "published_at": Field(
            "snippet.topLevelComment.snippet.publishedAt", required=True
        ),
        "like_count": Field(
            "snippet.topLevelComment.snippet.likeCount", IntegerType(), required=True
        ),
        "total_replies_count": Field(
            "snippet.totalReplyCount", IntegerType(), required=True
        ),
        "video_id": Field("snippet.videoId", required=True),
    },
}

BATCH_KINDS = ("videos", "comments")
BATCH_COLUMNS = ("run_date", "region_code")

# Spark ignores trailing content after the first JSON value. To detect it, each body is wrapped in
# an envelope with an end marker that stays intact only if the body is exactly one complete value.
# The marker is random so that a body cannot spoof it and close the envelope early.
_END_FIELD = f"end_{secrets.token_hex(16)}"
_END_MARKER = f'{{"{_END_FIELD}":true}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def validate_kind(kind: str) -> str:
    """Return the document kind, raising an error if it has no declared schema."""
    return check_choice("document kind", kind, DECLARED_FIELDS)


def declared_fields(kind: str, names: Sequence[str] | None = None) -> dict[str, Field]:
    """Return a document kind's fields keyed by column name, optionally limited to `names`."""
    fields = DECLARED_FIELDS[validate_kind(kind)]
    return {name: fields[name] for name in (fields if names is None else names)}


def item_schema(fields: Iterable[Field]) -> StructType:
    """Build a nested schema containing exactly the given fields."""
    schema = StructType()
    for field in fields:
        parent = schema
        for name in field.path.split(".")[:-1]:
            if name not in parent.names:
                parent.add(name, StructType())
            parent = parent[name].dataType
        parent.add(field.name, field.type)
    return schema


def _parse_in_envelope(body: Column, value_type: DataType) -> Column:
    envelope = F.concat(F.lit('{"values":['), body, F.lit(f",{_END_MARKER}]}}"))
    schema = (
        StructType().add("values", ArrayType(value_type)).add("fault", StringType())
    )
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_intact(parsed: Column, ends_with_marker: Column) -> Column:
    is_intact = (
        parsed["fault"].isNull() & (F.size(parsed["values"]) == 2) & ends_with_marker
    )
    return is_intact.eqNullSafe(True)


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one complete JSON value."""
    return evaluate_once(
        _parse_in_envelope(body, StringType()),
        lambda parsed: _is_intact(parsed, F.get(parsed["values"], 1) == _END_MARKER),
    )


def parse_items(body: Column, item_type: DataType) -> Column:
    """Parse the body's `items` array; return null unless it is in a single complete JSON object.

    A type mismatch nulls only the affected value, not its item. Only bodies that fail the first
    parse are parsed again, to distinguish type mismatches from malformed JSON.
    """
    document_schema = (
        StructType().add("items", ArrayType(item_type)).add(_END_FIELD, BooleanType())
    )

    def extract_items_if_valid(parsed: Column) -> Column:
        is_intact = _is_intact(parsed, F.get(parsed["values"], 1)[_END_FIELD])
        return F.when(is_intact | is_json(body), F.get(parsed["values"], 0)["items"])

    return evaluate_once(
        _parse_in_envelope(body, document_schema), extract_items_if_valid
    )


def count_items(body: Column) -> Column:
    """Return the number of items, or null if the body is invalid."""
    return F.array_size(parse_items(body, StructType()))


def read_items(
    files_df: DataFrame, kind: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Explode a batch or stream of files into one row per item, skipping invalid files.

    Returns the file columns except `body`, the item's 1-based `position`, and its declared fields.
    """
    return read_fields(files_df, declared_fields(kind, names))


def read_fields(files_df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Read items as in `read_items`, using an arbitrary mapping of column names to fields."""
    file_columns = [name for name in files_df.columns if name != "body"]
    items = parse_items(F.col("body"), item_schema(fields.values()))
    indexed_items = F.posexplode(items).alias("index", "item")
    exploded_df = repartition_for_parsing(files_df).select(*file_columns, indexed_items)
    return exploded_df.selectExpr(
        *file_columns,
        "index + 1 AS position",
        *(f"item.{field.path} AS {name}" for name, field in fields.items()),
    )


def with_batch_columns(files_df: DataFrame) -> DataFrame:
    """Add `run_date` and `region_code`, extracted from each video or comment file's path."""
    path = F.col("path")
    return files_df.withColumns(
        {"run_date": run_date_folder(path), "region_code": region_folder(path)}
    )


def read_batch_items(
    files_df: DataFrame, kind: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read video or comment items with `read_items`, adding `run_date` and `region_code`."""
    return read_items(with_batch_columns(files_df), kind, names)
