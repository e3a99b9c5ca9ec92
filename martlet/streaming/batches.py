"""Append-only tables of streaming sinks: one folder per micro-batch.

A batch replayed after a restart replaces its own folder with the same rows, so
together with the query's checkpoint every row is stored exactly once. Stored
rows are never rewritten; readers pick what is current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# The file source forgets files older than this, relative to the newest it has
# seen, and then skips those that land late. Longer than any file's age.
NEVER = "36500d"


def landed_files(spark: SparkSession, schema, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader that takes every landed file once, whatever its modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def store_batch(table: str, batch: DataFrame, batch_id: int, sort_by: str | None = None) -> DataFrame:
    """Store a micro-batch as its own folder of the table and return it read back.

    With ``sort_by`` its files hold separate ranges of that column, so that later
    reads can skip most of them.
    """
    folder = f"{table}/batch={batch_id}"
    rows = batch if sort_by is None else batch.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
    rows.write.mode("overwrite").parquet(folder)
    return batch.sparkSession.read.schema(batch.schema).parquet(folder)


def stored_rows(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows stored so far; none if nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
