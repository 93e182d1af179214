"""Readers for log batches, the employee directory and the tool grouping.

All readers use explicit schemas: nothing is inferred, so a file that lacks
a field reads it as NULL instead of changing the table's shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from promptmeter import schemas


def source_path(folder: str, table: str) -> str:
    """Path of one input table (``<folder>/<table>.parquet``) inside a source folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lower = path.lower().rstrip("/")
    if lower.endswith((".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")):
        return "json"
    if lower.endswith((".csv", ".csv.gz")):
        return "csv"
    return "parquet"


def read_log_batches(spark: SparkSession, path: str, fmt: str | None = None,
                     strict: bool = True) -> DataFrame:
    """Log batches from Parquet or JSON Lines with the explicit nested batch schema.

    JSON Lines: blank lines are skipped; a malformed line fails the read when
    ``strict`` (the default) and is left to ``read_malformed_lines`` otherwise.
    """
    kind = _format_of(path, fmt)
    if kind == "json":
        if strict:
            return spark.read.schema(schemas.LOG_BATCH).option("mode", "FAILFAST").json(path)
        return _parsed_lines(spark, path).where(F.col(f"batch.{_CORRUPT}").isNull()).select(
            *[F.col(f"batch.{name}") for name in schemas.LOG_BATCH.fieldNames()])
    df = spark.read.schema(schemas.LOG_BATCH).format(kind).load(path)
    return df.select(*schemas.LOG_BATCH.fieldNames())


def read_relay_batches(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Batches delivered by offline relays: log batches with ``arrivedAt`` in epoch milliseconds."""
    return spark.read.schema(schemas.RELAY_BATCH).format(_format_of(path, fmt)).load(path)


_CORRUPT = "_corrupt_line"


def _parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line that isn't blank as ``line`` and ``batch``, whose corrupt field holds a malformed line."""
    shape = StructType([*schemas.LOG_BATCH.fields, StructField(_CORRUPT, StringType())])
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.col("value").alias("line"),
                        F.from_json("value", shape, {"columnNameOfCorruptRecord": _CORRUPT}).alias("batch"))


def read_malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON Lines feed that a lenient ``read_log_batches`` leaves out, as ``line`` and ``file``."""
    return (_parsed_lines(spark, path).where(F.col(f"batch.{_CORRUPT}").isNotNull())
            .select("line", F.input_file_name().alias("file")))


def read_employees(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The employee directory with its five text columns.

    CSV is read as text with its header; an empty field is NULL. Parquet is
    read with the same all-text schema.
    """
    kind = _format_of(path, fmt)
    if kind == "csv":
        return read_employees_csv(spark, path)
    df = spark.read.schema(schemas.EMPLOYEE).format(kind).load(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in schemas.EMPLOYEE_COLUMNS])


# Marks a quoted empty field while reading, so it can be told apart from an empty (NULL) field.
_EMPTY = "\u0000empty\u0000"


def read_employees_csv(spark: SparkSession, path: str) -> DataFrame:
    """Directory CSV with a header, all text: ``,,`` is NULL and ``,"",`` is empty text.

    Spaces around values are kept and quoted fields may span lines.
    """
    df = (spark.read.schema(schemas.EMPLOYEE).option("header", True)
          .option("encoding", "UTF-8").option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("emptyValue", _EMPTY)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c)
                       for c in schemas.EMPLOYEE_COLUMNS])


def read_tool_groups(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The caller-defined tool → group table."""
    kind = _format_of(path, fmt)
    reader = spark.read.schema(schemas.TOOL_GROUP)
    if kind == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(kind).load(path).select("tool_name", "tool_group")

