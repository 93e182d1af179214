"""The log-batch stream: files of batches in a landing folder, read in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promptmeter import schemas


def read_log_batch_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, name_glob: str | None = None,
                          schema: StructType = schemas.LOG_BATCH) -> DataFrame:
    """A streaming DataFrame of log batches with an explicit schema, ``schemas.RELAY_BATCH`` for those of relays.

    ``folder`` may be a pattern; one that matches the table's path works both
    for a table stored as one file and for a folder of part files. Files (only those matching ``name_glob`` when given) are
    taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", False)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
