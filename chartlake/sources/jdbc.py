"""A warehouse backed by a relational database over JDBC."""

import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.arguments import check_run_date, check_stored_names, check_write_mode
from chartlake.concurrency import wait_for_previous_commit
from chartlake.scratch import materialize_with_metric, temporary_folder
from chartlake.session import is_single_process
from chartlake.sources.snapshots import TableExistsError
from chartlake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from chartlake.tables import (
    INGESTION_DATE,
    LAKE_CATEGORIES,
    COMMENT_TEXT,
    WAREHOUSE_KEYS,
    WAREHOUSE_TABLES,
    create_empty_df,
)

TRIAL_DATABASE_SETTING = "spark.chartlake.trialDatabaseUrl"

_STAGING_ATTEMPTS = 3

# Split column for each large table, with a SQL template that yields a number varying across rows.
_SCATTERED = {
    "videos": ("video_title", "LENGTH({})"),
    "video_stats": ("view_count", "{}"),
    "comments": (COMMENT_TEXT, "LENGTH({})"),
}


@dataclass(frozen=True)
class JdbcSettings:
    """Database connection settings and capabilities.

    `options` are Spark JDBC options, such as user and password. `stored_names` overrides physical
    table names. With `insert_only`, appends need only SELECT and INSERT privileges. With
    `assigns_keys`, the database generates the category keys.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5000
    connections: int = 4
    stored_names: Mapping[str, str] = field(default_factory=dict)
    insert_only: bool = False
    assigns_keys: bool = False

    @classmethod
    def for_trials(cls, spark: SparkSession) -> "JdbcSettings":
        """Return settings for `spark.chartlake.trialDatabaseUrl`, or an embedded database if unset.

        An embedded database is visible only to its own process, so it requires a local session.
        """
        url = spark.conf.get(TRIAL_DATABASE_SETTING, None)
        if not url and not is_single_process(spark):
            raise RuntimeError(
                f"set {TRIAL_DATABASE_SETTING} to a database that executors reach"
            )
        return cls(url or "jdbc:derby:memory:chartlake;create=true")


class JdbcWarehouse(Warehouse):
    """The five warehouse tables in one database or schema, on a server with a Spark JDBC dialect.

    Spark commits each partition of a JDBC write separately, and retries it if the executor is lost
    just after the commit. Rows are therefore loaded into a staging table, which is reloaded on a
    row count mismatch, and then copied to the target table in one transaction.

    Without the privilege to create a staging table, rows are inserted directly. Rows with the same
    key share a transaction, so a rerun completes an interrupted append. However, losing an executor
    right after its commit leaves duplicates, which `jobs.deduplication` removes.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JdbcSettings,
        database: str = DEFAULT_DATABASE,
    ):
        super().__init__(spark, database, settings.assigns_keys)
        self.settings = settings
        self._stored_names = check_stored_names(settings.stored_names, WAREHOUSE_TABLES)
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            settings.url
        )
        self._options = {
            "batchsize": str(settings.batch_size),
            "fetchsize": str(settings.batch_size),
            "numPartitions": str(settings.connections),
            **settings.options,
        }

    def create_database(self) -> None:
        """Create the database or schema for the warehouse tables."""
        self._execute(f"CREATE SCHEMA {self.database}")

    def exists(self, name: str) -> bool:
        table = self._stored_names[self.check_name(name)]
        with self._connect() as connection:
            metadata = connection.getMetaData()
            database = self.database
            if metadata.storesUpperCaseIdentifiers():
                database, table = database.upper(), table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                database = database.lower()
            escaped_underscore = metadata.getSearchStringEscape() + "_"
            schema, table = database.replace("_", escaped_underscore), table.replace(
                "_", escaped_underscore
            )
            if metadata.supportsSchemasInTableDefinitions():
                return metadata.getTables(None, schema, table, None).next()
            return metadata.getTables(database, None, table, None).next()

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        """Read a table in parallel, partitioned by ingestion date or else by category key range.

        A skewed date or key with more than one connection's share of the rows is split further.
        """
        name = self.check_name(name)
        spec = WAREHOUSE_TABLES[name]
        table = self._qualified(name)
        if INGESTION_DATE in spec.columns:
            predicate_weights = self._date_parts(table, dates)
        elif "category_key" in spec.columns:
            predicate_weights = self._key_parts(table)
        else:
            predicate_weights = {"1 = 1": 1}
        df = self._scan(table, self._evened_out(name, predicate_weights) or ["1 = 0"])
        return spec.conform(df).coalesce(self.settings.connections)

    def query(self, sql: str) -> DataFrame:
        """Push a SELECT down to the database and return its result."""
        return self._scan(f"({sql}) answer")

    def row_count(self, name: str) -> int:
        return self._count(self._qualified(name))

    def has_rows(self, name: str) -> bool:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.setMaxRows(1)
            return statement.executeQuery(
                f"SELECT 1 FROM {self._qualified(name)}"
            ).next()

    def write(self, name: str, df: DataFrame, mode: str) -> int:
        name = self.check_name(name)
        mode = check_write_mode(mode)
        table = self._qualified(name)
        has_generated_key = name == "categories" and self.assigns_keys
        if has_generated_key and "category_key" in df.columns and not df.isEmpty():
            raise ValueError(
                "the database assigns category keys, so these would not be kept"
            )
        df = (LAKE_CATEGORIES if has_generated_key else WAREHOUSE_TABLES[name]).conform(
            df
        )
        table_exists = self.exists(name)
        if table_exists and mode == "error":
            raise TableExistsError(f"the table {table} exists")
        if table_exists and mode == "ignore":
            return 0
        with temporary_folder(self.spark, "jdbc") as scratch_dir:
            # Materialize first so the whole cluster computes the rows, not just the few JDBC tasks.
            df, row_count = materialize_with_metric(df, F.count("*"), scratch_dir)
            wait_for_previous_commit()
            if not table_exists:
                self._create(table, df, has_generated_key)
            delete_statements = (
                [f"DELETE FROM {table}"] if table_exists and mode == "overwrite" else []
            )
            if not row_count:
                self._execute(*delete_statements)
            elif self.settings.insert_only and not delete_statements:
                # Categories are loaded only into an empty table, so the insert must be atomic.
                num_partitions = (
                    1 if name == "categories" else self._connections_for(row_count)
                )
                self._insert(
                    table, df.repartition(num_partitions, *WAREHOUSE_KEYS[name])
                )
            else:
                self._insert_at_once(table, df, row_count, delete_statements)
        return row_count

    def _create(self, table: str, df: DataFrame, has_generated_key: bool) -> None:
        self._insert(table, create_empty_df(self.spark, df.schema))
        if has_generated_key:
            is_mysql = self.settings.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            identity_clause = (
                "AUTO_INCREMENT PRIMARY KEY"
                if is_mysql
                else "GENERATED ALWAYS AS IDENTITY"
            )
            self._execute(
                f"ALTER TABLE {table} ADD COLUMN category_key BIGINT {identity_clause}"
            )

    def _insert_at_once(
        self, table: str, df: DataFrame, row_count: int, pre_statements: list[str]
    ) -> None:
        """Stage `df`, then run `pre_statements` and insert the rows in one transaction."""
        with self._staged(df, row_count) as staging_table:
            target_columns = ", ".join(self._quoted_columns(table, df.columns))
            staged_columns = ", ".join(self._quoted_columns(staging_table, df.columns))
            self._execute(
                *pre_statements,
                f"INSERT INTO {table} ({target_columns}) SELECT {staged_columns} FROM {staging_table}",
            )

    def _connections_for(self, row_count: int) -> int:
        return min(
            math.ceil(row_count / self.settings.batch_size), self.settings.connections
        )

    @contextmanager
    def _staged(self, df: DataFrame, row_count: int) -> Iterator[str]:
        staging_table = f"{self.database}.staging_{uuid.uuid4().hex[:20]}"
        self._insert(staging_table, create_empty_df(self.spark, df.schema))
        try:
            self._fill(staging_table, df, row_count)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame, row_count: int) -> None:
        for _ in range(_STAGING_ATTEMPTS):
            self._insert(
                staging_table, df.repartition(self._connections_for(row_count))
            )
            staged_count = self._count(staging_table)
            if staged_count == row_count:
                return
            self._execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(f"{staged_count} rows were staged instead of {row_count}")

    def _insert(self, table: str, df: DataFrame) -> None:
        writer = df.write
        if INGESTION_DATE in df.columns:
            # Spark maps strings to a LOB type by default, which some databases cannot compare.
            writer = writer.option(
                "createTableColumnTypes", f"{INGESTION_DATE} VARCHAR(10)"
            )
        writer.jdbc(self.settings.url, table, "append", self._options)

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.settings.url, table, predicates=predicates, properties=self._options
        )

    def _count(self, table: str) -> int:
        return int(self.query(f"SELECT COUNT(*) AS row_total FROM {table}").first()[0])

    def _date_parts(self, table: str, dates: Collection[str] | None) -> dict[str, int]:
        """Map each date's predicate to its weight, covering the whole table if `dates` is None."""
        (column,) = self._quoted_columns(table, [INGESTION_DATE])
        if dates is None:
            weights = (
                self._histogram(table, column)
                .selectExpr("string(value)", "rows")
                .collect()
            )
        else:
            weights = [(date, 1) for date in sorted(dates)]
        return {
            (
                f"{column} IS NULL"
                if date is None
                else f"{column} = '{check_run_date(date)}'"
            ): weight
            for date, weight in weights
        }

    def _key_parts(self, table: str) -> dict[str, int]:
        """Map predicates for category key ranges and null keys to their row counts.

        Equal-width ranges would be skewed: one outlier key puts all the others in the same range.
        """
        (key_column,) = self._quoted_columns(table, ["category_key"])
        # Safe to collect: one key per region and category is a few thousand rows at any scale.
        counts = dict(self._histogram(table, key_column).collect())
        predicate_weights = {f"{key_column} IS NULL": counts.pop(None, 0)}
        target_rows = sum(counts.values()) / self.settings.connections
        lower_bound = "IS NOT NULL"
        range_rows = 0
        for value, count in sorted(counts.items()):
            if range_rows >= target_rows:
                predicate_weights[
                    f"{key_column} {lower_bound} AND {key_column} < {value}"
                ] = range_rows
                lower_bound, range_rows = f">= {value}", 0
            range_rows += count
        return {**predicate_weights, f"{key_column} {lower_bound}": range_rows}

    def _histogram(self, table: str, column: str) -> DataFrame:
        counts_df = self.query(
            f"SELECT {column}, COUNT(*) AS total FROM {table} GROUP BY {column}"
        )
        return counts_df.toDF("value", "rows").withColumn(
            "rows", F.col("rows").cast("bigint")
        )

    def _evened_out(self, name: str, predicate_weights: Mapping[str, int]) -> list[str]:
        """Return the predicates, splitting any too large for one connection into modulo buckets."""
        if name not in _SCATTERED:
            return list(predicate_weights)
        column, template = _SCATTERED[name]
        split_expr = template.format(
            *self._quoted_columns(self._qualified(name), [column])
        )
        predicates = []
        total_weight = max(sum(predicate_weights.values()), 1)
        for predicate, weight in predicate_weights.items():
            num_buckets = round(self.settings.connections * weight / total_weight)
            bucket_expr = f"ABS(MOD(COALESCE({split_expr}, 0), {num_buckets}))"
            bucket_predicates = [
                f"{predicate} AND {bucket_expr} = {bucket}"
                for bucket in range(num_buckets)
            ]
            predicates += bucket_predicates if num_buckets > 1 else [predicate]
        return predicates

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{self._stored_names[self.check_name(name)]}"

    def _quoted_columns(self, table: str, columns: Collection[str]) -> list[str]:
        """Return quoted column identifiers, matching the case in the table definition."""
        columns_by_lowercase = {
            name.lower(): name for name in self._scan(table).columns
        }
        return [
            self._dialect.quoteIdentifier(columns_by_lowercase[name])
            for name in columns
        ]

    def _execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> closing:
        """Open a connection via Spark's connection factory, with the same options and classpath."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.settings.url, self.database, jvm.PythonUtils.toScalaMap(self._options)
        )
        return closing(self._dialect.createConnectionFactory(options).apply(-1))
