"""Text and delimited-file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def read_lines_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a folder as a stream of lines, column ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def csv_table(spark: SparkSession, name: str, path: str, schema: StructType | str,
              sep: str = ",") -> DataFrame:
    """Register a headerless delimited file as a typed temporary view ``name``.

    Malformed rows become nulls rather than failing the job (``PERMISSIVE``).
    """
    df = (spark.read.schema(schema).option("sep", sep).option("header", "false")
          .option("mode", "PERMISSIVE").csv(path))
    df.createOrReplaceTempView(name)
    return df
