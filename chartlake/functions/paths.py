"""Extract metadata from raw file paths.

    util/regions.json
    util/categories/<region>.json
    raw/<run date>/<region>/videos_<page>.json
    raw/<run date>/<region>/comments_<serial number>.json

Segments are indexed from the end, so a base path prefix does not affect the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REGION_LIST_PATH = "util/regions.json"
CATEGORY_FOLDER = "util/categories"
BATCH_FOLDER = "raw"


def path_part(path: Column, index: int) -> Column:
    """Return the segment at `index` (1-based, negative from the end), or null if out of range."""
    return F.try_element_at(F.split(path, "/"), F.lit(index))


def file_stem(path: Column) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(path_part(path, -1), ".", 1)


def file_number(path: Column) -> Column:
    """Return the numeric suffix of the file stem."""
    return F.substring_index(file_stem(path), "_", -1).try_cast("bigint")


def region_folder(path: Column) -> Column:
    """Extract the region from a video or comment file path."""
    return path_part(path, -2)


def run_date_folder(path: Column) -> Column:
    """Extract the run date from a video or comment file path."""
    return path_part(path, -3)
