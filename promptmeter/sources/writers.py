"""Writers for the warehouse and the two export formats.

Writers never replace an existing folder: callers write each run into a new
run folder (see ``storage.new_run``), and each format can be read back with
its explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter import schemas
from promptmeter.sources.readers import read_employees_csv


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new Parquet table, optionally partitioned by the given columns."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_log_batches_jsonl(batches: DataFrame, path: str) -> None:
    """Write batches as gzipped JSON Lines with the source field names.

    Messages repeat their keys, so plain text would be about ten times as large.
    """
    cols = schemas.LOG_BATCH.fieldNames()
    (batches.select(*cols).write.mode("errorifexists")
     .option("ignoreNullFields", False).option("compression", "gzip").json(path))


def read_back_log_batches_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOG_BATCH).option("mode", "FAILFAST").json(path)


def write_employees_csv(employees: DataFrame, path: str) -> None:
    """Write the directory as UTF-8 CSV with a header; NULL is an empty field.

    Fields holding commas, quotes or line breaks are quoted; an empty string
    is written as ``""`` so it reads back as an empty string, not NULL.
    """
    (employees.select(*schemas.EMPLOYEE_COLUMNS).write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


read_back_employees_csv = read_employees_csv
