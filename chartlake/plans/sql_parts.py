"""SQL fragments shared by multiple plans.

Each plan's `*_SQL` constant is a reference implementation in DuckDB SQL, kept as simple as
possible. The tests compare each plan's output with the result of its reference query.
"""


def files_sql(table: str) -> str:
    """Build a subquery adding run date, region and `items` (null for invalid bodies) to each file."""
    return f"""(
        SELECT *, split_part(path, '/', 2) AS run_date, split_part(path, '/', 3) AS region_code,
            CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body, '$.items') = 'ARRAY'
                    THEN json_extract(body, '$.items[*]') END
            END AS items
        FROM {table})"""


def items_sql(table: str) -> str:
    """Build a subquery that explodes files into one row per `item`, with its position `pos`."""
    return f"""(
        SELECT path, landed_at, run_date, region_code,
            unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos
        FROM {files_sql(table)})"""


def whole_number_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Build an expression that parses a string as an integer, or yields null if it is invalid."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+) *$', 1) AS {sql_type})"


def parse_timestamp_sql(expr: str) -> str:
    """Build an expression that parses an ISO 8601 string into a timezone-naive UTC timestamp."""
    pattern = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
    return (
        f"timezone('UTC', TRY_CAST(regexp_extract({expr}, '{pattern}') AS TIMESTAMPTZ))"
    )


NEWEST_LIST_SQL = "(SELECT * FROM region_files ORDER BY landed_at DESC LIMIT 1)"

BATCH_FILES_SQL = f"""(
    SELECT 'videos' AS kind, * FROM {files_sql("video_files")}
    UNION ALL SELECT 'comments', * FROM {files_sql("comment_files")})"""

RUN_DATES_SQL = """(
    SELECT split_part(path, '/', 2) FROM video_files
    UNION SELECT split_part(path, '/', 2) FROM comment_files)"""
