"""Helpers the text operators share: checkpoints, per-process caches, Arrow maps, row numbers."""

from __future__ import annotations

import sys
import tempfile
import types
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

if TYPE_CHECKING:
    import pyarrow as pa

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file (a vocabulary) as bytes, from a local path or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).head()["content"])


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder the session names in ``spark.checkpoint.dir``.

    Only a session without one, such as a local test, gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table to a new shared folder and reads it back from there.

    The folder lies beside the checkpoints and is deleted at the end, so that a result must be
    written or checkpointed before.
    """
    folder = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    tables = 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal tables
        tables += 1
        df.write.parquet(f"{folder}/{tables}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{tables}")

    try:
        yield stored
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def per_process(key: tuple, build: Callable[[], Any]) -> Any:
    """``build()``, made once in each Python worker process and kept for its later tasks."""
    kept = sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker"))
    if key not in kept.__dict__:
        kept.__dict__[key] = build()
    return kept.__dict__[key]


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], Sequence[Any]],
              added: str, drop: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Append the columns ``added`` (a DDL string) that ``fn`` computes from each Arrow batch.

    Input columns in ``drop``, and those named like an added column, are left out of the result.
    With ``rows``, larger batches are handed to ``fn`` in parts of that many rows, for results
    that take much more memory than the input.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in {*drop, *new.names}]
    schema = T.StructType([*kept, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        parts = batches if rows is None else (
            b.slice(start, rows) for b in batches for start in range(0, b.num_rows, rows))
        for batch in parts:
            made = fn(batch)
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            columns += [x if isinstance(x, pa.Array) else pa.array(x, target.field(f.name).type)
                        for f, x in zip(new.fields, made, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=target.names)

    return df.mapInArrow(run, schema)


def in_order(df: DataFrame, order: Sequence[Column], size: Column | None = None,
             partitions: int | None = None) -> DataFrame:
    """Number all rows in a global order, and sum ``size`` over all earlier rows.

    Adds ``row_number`` (from 0) and ``sum_before`` (long). The rows are range-partitioned and
    sorted, which splits any run of equal leading keys that the later keys tell apart, and
    written to the checkpoint folder, so that the places stay fixed if a task runs again. Only
    one total for each partition is gathered to offset them.
    """
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    size = F.lit(0) if size is None else size
    fixed = checkpointed(ranged.withColumn("_size", size.cast("long")))
    place = F.monotonically_increasing_id()
    placed = fixed.withColumn("_place", place).withColumns({
        "_part": F.shiftright("_place", 33), "_index": F.col("_place").bitwiseAND((1 << 33) - 1)})
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.sum("_size").alias("_sum")) \
        .select("_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_rows"),
                F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_sizes"))
    within = Window.partitionBy("_part").orderBy("_index") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_inside", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    return summed.join(F.broadcast(offsets), "_part").withColumns({
        "row_number": F.col("_rows") + F.col("_index"),
        "sum_before": F.col("_sizes") + F.col("_inside"),
    }).drop("_part", "_place", "_index", "_inside", "_rows", "_sizes", "_size")
