"""The stored tables of a mart: ordinary Parquet tables of one database in the session's catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from martlet.session import shared_root

# Tables that grow with time are partitioned by the UTC month of this column, so
# that replacing rows rewrites only the months they lie in.
PARTITIONED_BY = {
    "dim_item_history": "valid_from_utc",
    "fct_purchases": "time_order_received_utc",
    "fct_purchases_items": "time_order_received_utc",
}
MONTH = "stored_month"

# Removes a write's shuffle files as soon as it ends; otherwise they fill the disks until the session collects its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The table property that holds the number of NULLs in each column, as JSON.
NULL_ROWS = "null_rows"


def _counting_nulls(df: DataFrame) -> tuple[DataFrame, Observation]:
    """The same rows, and the NULLs of each column once they have been written.

    It comes last before the write, where Spark counts no task twice even if executors are lost.
    """
    nulls = Observation()
    return df.observe(nulls, *(F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns)), nulls


class Mart:
    """One database. It is created in the shared folder unless the catalog has it already."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        if not spark.catalog.databaseExists(database):
            folder = f"{shared_root(spark)}/martlet/{database}-{uuid.uuid4().hex[:12]}"
            spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _with_month(self, table: str, df: DataFrame) -> DataFrame:
        by = PARTITIONED_BY.get(table)
        return df if by is None else df.withColumn(MONTH, F.date_format(by, "yyyy-MM"))

    @contextmanager
    def _set(self, option: str, value: str) -> Iterator[None]:
        earlier = self.spark.conf.get(option)
        self.spark.conf.set(option, value)
        try:
            yield
        finally:
            self.spark.conf.set(option, earlier)

    def _save(self, table: str, rows: DataFrame) -> None:
        # Keys are most of a table, and unlike snappy zstd makes hexadecimal text smaller.
        writer = rows.write.mode("overwrite").option("compression", "zstd")
        (writer.partitionBy(MONTH) if table in PARTITIONED_BY else writer).saveAsTable(self._name(table))

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.months(table).drop(MONTH)

    def months(self, table: str) -> DataFrame:
        """The table with the month each row is stored under."""
        return self.spark.table(self._name(table))

    def null_rows(self, table: str) -> dict[str, int] | None:
        """The NULLs in each column, as counted while the table was written; None if stored rows have been replaced since."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").where(F.col("key") == NULL_ROWS).first()
        return json.loads(properties["value"]) if properties else None

    def _record_null_rows(self, table: str, counts: dict[str, int]) -> None:
        self.spark.sql(f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ('{NULL_ROWS}' = '{json.dumps(counts)}')")

    def _forget_null_rows(self, table: str) -> None:
        """Done before stored rows change, so that a write that stops halfway leaves no wrong counts."""
        self.spark.sql(f"ALTER TABLE {self._name(table)} UNSET TBLPROPERTIES IF EXISTS ('{NULL_ROWS}')")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table that ``df`` does not read, and return it read back."""
        counted, nulls = _counting_nulls(self._with_month(table, df))
        with self._set(CLEANUP, "true"):
            self._save(table, counted)
        self._record_null_rows(table, {c: nulls.get.get(c, 0) for c in df.columns})
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> None:
        columns = self.spark.table(self._name(table)).columns
        before = self.null_rows(table)
        self._forget_null_rows(table)
        counted, nulls = _counting_nulls(self._with_month(table, df).select(*columns))
        with self._set(CLEANUP, "true"):
            counted.write.insertInto(self._name(table))
        if before is not None:
            self._record_null_rows(table, {c: n + nulls.get.get(c, 0) for c, n in before.items()})

    def replace_months(self, table: str, months: list[str], df: DataFrame) -> None:
        """Make ``df`` the only rows of these months. It may read the same table: files are swapped once all are written."""
        columns = self.spark.table(self._name(table)).columns
        self._forget_null_rows(table)
        rows = self._with_month(table, df)
        left = {r[0] for r in df.select(F.date_format(PARTITIONED_BY[table], "yyyy-MM")).distinct().collect()}
        with self._set("spark.sql.sources.partitionOverwriteMode", "dynamic"), self._set(CLEANUP, "true"):
            rows.select(*columns).write.mode("overwrite").insertInto(self._name(table))
        for month in set(months) - left:
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS PARTITION ({MONTH} = '{month}')")

    def add_columns(self, table: str, fields: list[StructField]) -> None:
        """Add columns to the table's definition; stored rows have NULL there and no file is written."""
        self._forget_null_rows(table)
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"ALTER TABLE {self._name(table)} ADD COLUMNS ({added})")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def start_from(self, other: Mart, tables: list[str]) -> Mart:
        """Copy another mart's tables, to load on top of them and leave the others as they are."""
        found = {table: (other.months(table), other.null_rows(table)) for table in tables}
        with ThreadPoolExecutor(len(tables)) as pool:  # small tables don't wait for large ones
            list(pool.map(lambda table: self._copy(table, *found[table]), tables))
        return self

    def _copy(self, table: str, rows: DataFrame, nulls: dict[str, int] | None) -> None:
        """Files hold one month each, so they are copied without a shuffle."""
        self._save(table, rows)
        if nulls is not None:
            self._record_null_rows(table, nulls)
