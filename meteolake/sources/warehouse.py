"""The warehouse: typed Parquet tables for places, daily facts and the run log.

Tables are folders of Parquet files under a root the caller passes. Loads append files to the
current version of a table; jobs that change stored rows write a new version beside it. One
view in the catalog, `published`, names the version of each table that is current (for daily
facts, of each month). It is the only record of that: replacing it switches all readers, and
several tables at once, from the old rows to the new ones. Tables are read by name in the
`database` namespace. A warehouse that outlives its session needs a catalog that does, too.

Daily facts, removed ones, their forecasts' history and monthly summaries are partitioned by month (`weather_month`, 'yyyy-MM'). A load
only needs the stored keys of the months its rows fall in, so its anti-join reads those
partitions alone instead of every key ever stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.schemas import (
    CORRECTED_PLACES_SCHEMA,
    FACTS_SCHEMA,
    FORECAST_HISTORY_SCHEMA,
    HISTORY_RUNS_SCHEMA,
    LOCATIONS_SCHEMA,
    MERGED_LOCATIONS_SCHEMA,
    MONTHLY_SUMMARIES_SCHEMA,
    REFUSED_DOCUMENTS_SCHEMA,
    REFUSED_ROWS_SCHEMA,
    REMOVED_FACTS_SCHEMA,
    RUN_LOG_SCHEMA,
    SUMMARY_REFRESH_SCHEMA,
)
from meteolake.sources.files import rows_if_present

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "locations": LOCATIONS_SCHEMA,
    "weather_daily": FACTS_SCHEMA,
    "etl_run_log": RUN_LOG_SCHEMA,
    "merged_locations": MERGED_LOCATIONS_SCHEMA,
    "removed_facts": REMOVED_FACTS_SCHEMA,
    "refused_documents": REFUSED_DOCUMENTS_SCHEMA,
    "monthly_summaries": MONTHLY_SUMMARIES_SCHEMA,
    "summary_refresh": SUMMARY_REFRESH_SCHEMA,
    "refused_rows": REFUSED_ROWS_SCHEMA,
    "corrected_places": CORRECTED_PLACES_SCHEMA,
    "forecast_history": FORECAST_HISTORY_SCHEMA,
    "history_runs": HISTORY_RUNS_SCHEMA,
}
MAIN_TABLES = ["locations", "weather_daily", "etl_run_log"]

# Columns that are stored with a table but are no part of it: the fetch run that brought a
# fact, and for a job run its fetch run and the first id that its facts can have.
BOOKKEEPING = {
    "weather_daily": [T.StructField("batch_id", T.LongType())],
    "etl_run_log": [T.StructField("batch_id", T.LongType()), T.StructField("first_fact_id", T.LongType())],
}

# The surrogate key of each table. The largest value given out stands in the published view, so
# finding the next id reads no key column.
ID_COLUMNS = {"locations": "location_id", "weather_daily": "weather_id", "etl_run_log": "run_id"}

MONTH_COLUMN, VERSION_COLUMN, FIRST_VERSION = "weather_month", "table_version", "v0"


def fact_month(weatherdate: Column) -> Column:
    """The 'yyyy-MM' month of a TIMESTAMP_NTZ day, independent of the session time zone."""
    return F.date_format(F.to_date(weatherdate), "yyyy-MM")


def _month_of_day() -> Column:
    return fact_month(F.col("weatherdate"))


# Partition column of each partitioned table, and how it is derived from the rows.
PARTITIONS: dict[str, tuple[str, Callable[[], Column]]] = {
    "weather_daily": (MONTH_COLUMN, _month_of_day),
    "removed_facts": (MONTH_COLUMN, _month_of_day),
    "forecast_history": (MONTH_COLUMN, _month_of_day),
    "monthly_summaries": (MONTH_COLUMN, lambda: F.date_format("month", "yyyy-MM")),
}


def partition_columns(table: str) -> list[str]:
    return [PARTITIONS[table][0], VERSION_COLUMN] if table in PARTITIONS else [VERSION_COLUMN]


def stored_schema(table: str) -> T.StructType:
    """The table's schema as stored: its columns, the bookkeeping ones and the partition columns."""
    partitions = [T.StructField(c, T.StringType()) for c in partition_columns(table)]
    return T.StructType(TABLE_SCHEMAS[table].fields + BOOKKEEPING.get(table, []) + partitions)


class Warehouse:
    """Typed tables under `root`, which may be any Hadoop-compatible URI."""

    def __init__(self, spark: SparkSession, root: str, database: str = "weather_etl"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, table: str) -> str:
        """The folder holding the files of all the table's versions."""
        return f"{self.root}/{table}/rows"

    def _published(self) -> tuple[dict[str, str], dict[str, int]]:
        """The current version of each table or month, and the largest id of each table."""
        row = self.spark.table(f"{self.database}.published").first()
        if row["root"] != self.root:
            raise ValueError(f"{self.database} is the warehouse under {row['root']}, not {self.root}")
        return row["versions"], row["top_ids"]

    def _publish(self, versions: dict[str, str], top_ids: dict[str, int]) -> None:
        """Make this the current state, for all tables and readers in one step."""
        named = ", ".join(f"'{name}', '{version}'" for name, version in sorted(versions.items()))
        tops = ", ".join(f"'{name}', {top}L" for name, top in sorted(top_ids.items()))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.published AS "
            f"SELECT '{self.root}' AS root, map({named}) AS versions, map({tops}) AS top_ids"
        )

    def versions(self, table: str) -> dict[str, str]:
        """The current version of the table (under its name) and of each month that was replaced
        since ('<table>/<yyyy-MM>'). Appended rows change none of them."""
        return {name: version for name, version in self._published()[0].items() if name.split("/")[0] == table}

    def next_id(self, table: str) -> int:
        """One above the largest id that `table` holds or that was ever reserved for it."""
        return self._published()[1][table] + 1

    def reserve_ids(self, table: str, count: int) -> int:
        """Set `count` new ids aside and return the first. A load that stops before it has
        written its rows leaves a gap, never ids that are given out twice."""
        first = self.next_id(table)
        self._raise_top(table, first + count - 1)
        return first

    def _raise_top(self, table: str, top: int | None) -> None:
        versions, top_ids = self._published()
        if top is not None and top > top_ids[table]:
            self._publish(versions, top_ids | {table: top})

    def create_tables(self, reset: bool = False) -> list[str]:
        """Create the typed tables if absent, leaving existing data alone; returns the names of
        the places, daily facts and run log. `reset` empties all tables: each is switched to a
        new, empty version. Files of older versions stay."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.database}")
        if not self.spark.catalog.tableExists(f"{self.database}.published"):
            if rows_if_present(lambda: self.spark.read.schema(LOCATIONS_SCHEMA).parquet(self.path("locations"))) is not None:
                raise ValueError(f"{self.root} holds tables that this session's catalog does not know; use the catalog that they were made with")
            self._publish(dict.fromkeys(TABLE_SCHEMAS, FIRST_VERSION), dict.fromkeys(ID_COLUMNS, 0))
        elif reset:
            self.publish({table: (f"v{uuid.uuid4().hex}", None) for table in TABLE_SCHEMAS})
        versions, top_ids = self._published()
        if not set(TABLE_SCHEMAS) <= set(versions):  # made before some of the tables were known
            self._publish(dict.fromkeys(TABLE_SCHEMAS, FIRST_VERSION) | versions, top_ids)
        for table in TABLE_SCHEMAS:
            if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
                self._register(table)
        return [f"{self.database}.{table}" for table in MAIN_TABLES]

    def _register(self, table: str) -> None:
        """Name the table in the catalog, as a view of its current rows."""
        self.spark.createDataFrame([], stored_schema(table)).write.partitionBy(*partition_columns(table)).mode("ignore").parquet(self.path(table))
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored_schema(table).fields)
        files = f"{self.database}.{table}_files"
        # Partitions are found in the folder, so a write need not register them.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({ddl}) USING parquet LOCATION '{self.path(table)}'")
        current = f"(SELECT versions FROM {self.database}.published)"
        version = f"{current}['{table}']"
        if table in PARTITIONS:
            version = f"coalesce({current}[concat('{table}/', {PARTITIONS[table][0]})], {version})"
        columns = ", ".join(f"`{f.name}`" for f in TABLE_SCHEMAS[table].fields)
        rows = f"SELECT {columns} FROM {files} WHERE {VERSION_COLUMN} = {version}"
        if table == "etl_run_log":
            rows = f"SELECT run.* FROM (SELECT max_by(struct({columns}), end_time IS NOT NULL) AS run FROM ({rows}) GROUP BY run_id)"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{table} AS {rows}")

    def _current_version(self, table: str) -> str:
        """SQL for the version that a row must have to be current, which can depend on its month."""
        versions, _ = self._published()
        months = {name.split("/")[1]: version for name, version in versions.items() if name.startswith(f"{table}/")}
        cases = "".join(f" WHEN {MONTH_COLUMN} = '{month}' THEN '{version}'" for month, version in sorted(months.items()))
        return f"CASE{cases} ELSE '{versions[table]}' END" if cases else f"'{versions[table]}'"

    def read_stored(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The table's current rows with their bookkeeping columns. For daily facts, `months`
        ('yyyy-MM') limits the read to those partitions."""
        rows = self.spark.read.schema(stored_schema(table)).parquet(self.path(table))
        rows = rows.where(f"{VERSION_COLUMN} = {self._current_version(table)}")
        if months is not None and table in PARTITIONS:
            rows = rows.where(F.col(PARTITIONS[table][0]).isin(list(months)))
        return rows.drop(*partition_columns(table))

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The table's current rows. A run of the run log is logged when it starts and again
        when it ends; it has one row here, without an end as long as it has not ended."""
        rows, columns = self.read_stored(table, months), TABLE_SCHEMAS[table].fieldNames()
        if table == "etl_run_log":
            return rows.groupBy("run_id").agg(F.max_by(F.struct(*columns), F.col("end_time").isNotNull()).alias("run")).select("run.*")
        return rows.select(*columns)

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to the table as new files in one write job."""
        self._write(table, rows, F.expr(self._current_version(table)))

    def write_version(self, table: str, rows: DataFrame) -> str:
        """Write rows beside the table's current ones, unseen by readers until published."""
        version = f"v{uuid.uuid4().hex}"
        self._write(table, rows, F.lit(version))
        return version

    def publish(self, changes: dict[str, tuple[str, list[str] | None]]) -> None:
        """Switch readers to new versions: for each table its version, and the months that it
        replaces (None: the whole table). All changes take effect in one step."""
        versions, top_ids = self._published()
        for table, (version, months) in changes.items():
            if months is None:
                versions = {name: v for name, v in versions.items() if not name.startswith(f"{table}/")} | {table: version}
            else:
                versions = versions | {f"{table}/{month}": version for month in months}
        self._publish(versions, top_ids)

    def replace_months(self, table: str, rows: DataFrame, months: list[str]) -> None:
        """Put `rows` in the place of all current rows of `months`. They must lie in those months."""
        if months:
            self.publish({table: (self.write_version(table, rows), months)})

    def _write(self, table: str, rows: DataFrame, version: Column) -> None:
        """Write rows and raise the table's largest id to theirs, seen on the way.

        Rows partitioned by month are first clustered with a rebalance, so each partition
        gets files from few tasks, while adaptive execution still splits a large one."""
        extra = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in BOOKKEEPING.get(table, [])]
        rows = rows.select(*TABLE_SCHEMAS[table].fieldNames(), *extra)
        if table in PARTITIONS:
            name, value = PARTITIONS[table]
            rows = rows.withColumn(name, value()).hint("rebalance", name)
        rows, seen = rows.withColumn(VERSION_COLUMN, version), None
        if table in ID_COLUMNS:
            seen = Observation(f"ids_{table}_{uuid.uuid4().hex[:8]}")
            rows = rows.observe(seen, F.max(ID_COLUMNS[table]).alias("top"), F.count(F.lit(1)).alias("rows"))
        rows.write.partitionBy(*partition_columns(table)).mode("append").parquet(self.path(table))
        if seen is not None:
            self._raise_top(table, seen.get.get("top"))
        self.spark.catalog.refreshTable(f"{self.database}.{table}_files")


__all__ = ["Warehouse", "TABLE_SCHEMAS"]
