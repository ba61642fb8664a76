"""Schemas, keys and partitioning of the stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INGESTION_DATE = "ingestion_date_utc"
INGESTION_TIME = "ingestion_time_utc"
AUTHOR = "author_display_name"
COMMENT_TEXT = "author_comment_original"

# Code and name of the global chart, which does not appear in any region list.
GLOBAL_REGION_CODE = "GL"
GLOBAL_REGION_NAME = "Global"

CHART_KEY = (INGESTION_DATE, "region_code")
CHART_ENTRY_KEY = ("video_id", "region_code", INGESTION_DATE)
CATEGORY_NATURAL_KEY = ("category_id", "region_code")
COUNT_COLUMNS = ("view_count", "like_count", "comment_count")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).filter("false").selectExpr(*columns)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema. Tables with an ingestion date column are partitioned by it."""

    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition_by(self) -> tuple[str, ...]:
        return (INGESTION_DATE,) if INGESTION_DATE in self.columns else ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns in schema order; fail if any are missing."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )


RAW_FILES = TableSpec(
    _build_schema(path=StringType(), landed_at=TimestampType(), body=StringType())
)

REGIONS = TableSpec(_build_schema(region_code=StringType(), region_name=StringType()))

LAKE_CATEGORIES = TableSpec(
    _build_schema(
        category_id=IntegerType(), category_title=StringType(), region_code=StringType()
    )
)

LAKE_VIDEOS = TableSpec(
    _build_schema(
        video_id=StringType(),
        category_id=StringType(),
        published_date_utc=DateType(),
        published_time_utc=StringType(),
        channel_id=StringType(),
        video_title=StringType(),
        channel_name=StringType(),
        default_language=StringType(),
        live_broadcast_content=StringType(),
        default_audio_language=StringType(),
        content_definition=StringType(),
        content_made_for_kids=BooleanType(),
        view_count=LongType(),
        like_count=LongType(),
        comment_count=LongType(),
        paid_product_placement=BooleanType(),
        rating_type=StringType(),
        rating_value=StringType(),
        region_code=StringType(),
        content_duration_seconds=LongType(),
        ingestion_date_utc=StringType(),
        ingestion_time_utc=StringType(),
    )
)

COMMENTS = TableSpec(
    _build_schema(
        comment_id=StringType(),
        author_display_name=StringType(),
        content_channel_id=StringType(),
        author_comment_original=StringType(),
        published_date_utc=DateType(),
        published_time_utc=StringType(),
        like_count=IntegerType(),
        total_replies_count=IntegerType(),
        video_id=StringType(),
        ingestion_date_utc=StringType(),
        ingestion_time_utc=StringType(),
    )
)

_CATEGORY_KEY_FIELD = StructField("category_key", LongType())
_CHART_ENTRY_COLUMNS = {
    "category_id",
    "region_code",
    INGESTION_DATE,
    INGESTION_TIME,
    *COUNT_COLUMNS,
}

CATEGORY_DIMENSION = TableSpec(
    StructType([_CATEGORY_KEY_FIELD, *LAKE_CATEGORIES.schema])
)

VIDEO_DIMENSION = TableSpec(
    StructType(
        [
            *(f for f in LAKE_VIDEOS.schema if f.name not in _CHART_ENTRY_COLUMNS),
            _CATEGORY_KEY_FIELD,
        ]
    )
)

VIDEO_STATS = TableSpec(
    StructType(
        [
            LAKE_VIDEOS.schema[name]
            for name in (*CHART_ENTRY_KEY, INGESTION_TIME, *COUNT_COLUMNS)
        ]
    )
)

LAKE_TABLES = {
    "regions": REGIONS,
    "categories": LAKE_CATEGORIES,
    "videos": LAKE_VIDEOS,
    "comments": COMMENTS,
}

WAREHOUSE_TABLES = {
    "regions": REGIONS,
    "categories": CATEGORY_DIMENSION,
    "videos": VIDEO_DIMENSION,
    "video_stats": VIDEO_STATS,
    "comments": COMMENTS,
}

# Natural key of each warehouse table. Loads use these for lookups; the tables do not enforce them.
WAREHOUSE_KEYS = {
    "regions": ("region_code",),
    "categories": CATEGORY_NATURAL_KEY,
    "videos": ("video_id",),
    "video_stats": CHART_ENTRY_KEY,
    "comments": ("comment_id",),
}
