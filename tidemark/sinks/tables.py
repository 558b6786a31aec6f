"""Writes into Parquet tables that touch only what changed and can be repeated.

:func:`append_new` adds rows whose key is not stored yet, :func:`append_newer` adds rows that are
newer than the stored ones of their key, and :func:`replace_days` replaces whole days.  No write
depends on an earlier one having ended well: a write that stopped half-way is completed by running
it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder column of keyed tables; rows of one key share a folder.
SHARE = "key_share"
#: Folders of a keyed table.  A table keeps the number that it was started with.
SHARES = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there; a store that can't be asked raises instead of saying no."""
    fs, root = _fs(spark, path)
    return fs.exists(root)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, so that its files appear at ``target`` together."""
    fs, path = _fs(spark, source)
    if not fs.rename(path, _fs(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def _same_key(keys: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"l.`{k}` <=> r.`{k}`" for k in keys))


def _shared_out(new: DataFrame, keys: Sequence[str], shares: int) -> DataFrame:
    return new.withColumn(SHARE, F.pmod(F.xxhash64(*keys), F.lit(shares)).cast("int"))


def _stored_beside(new: DataFrame, path: str) -> DataFrame | None:
    """The stored rows in the folders that the keys of ``new`` belong to."""
    spark = new.sparkSession
    if not folder_exists(spark, path):
        return None
    touched = [r[0] for r in new.select(SHARE).distinct().collect()]
    return spark.read.schema(new.schema).parquet(path).where(F.col(SHARE).isin(touched))


def _append(rows: DataFrame, path: str) -> None:
    rows.repartition(SHARE).write.mode("append").partitionBy(SHARE).parquet(path)


def append_new(new: DataFrame, path: str, keys: Sequence[str], shares: int = SHARES) -> None:
    """Append the rows whose key is not stored yet, one for each key (nulls equal nulls).

    Only these rows are written, and only the keys in the folders they belong to are read.  Running
    it again appends what is missing, if anything.
    """
    fresh = _shared_out(new.dropDuplicates(list(keys)), keys, shares)
    stored = _stored_beside(fresh, path)
    if stored is not None:
        fresh = fresh.alias("l").join(stored.select(*keys).alias("r"), _same_key(keys), "left_anti")
    _append(fresh, path)


def append_newer(new: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                 shares: int = SHARES) -> None:
    """Append the newest row of each key, by ``order``, where it is newer than all stored ones.

    Earlier rows stay as history; :func:`newest_rows` gives the current row of each key.  Batches in
    any split and order, repeated or not, lead to the same current rows.
    """
    fresh = _shared_out(_newest(new, keys, order), keys, shares)
    stored = _stored_beside(fresh, path)
    if stored is not None:
        at_least = F.struct(*[F.col(f"r.{o}") for o in order]) >= \
            F.struct(*[F.col(f"l.{o}") for o in order])
        fresh = fresh.alias("l").join(stored.select(*keys, *order).alias("r"),
                                      _same_key(keys) & at_least, "left_anti")
    _append(fresh, path)


def _newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    row = F.max_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(row.alias("__row")) \
        .select("__row.*")


def newest_rows(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
                ) -> DataFrame:
    """The current row of each key in a table written by :func:`append_newer`."""
    return _newest(spark.read.parquet(path).drop(SHARE), keys, order)


def replace_days(new: DataFrame, path: str, day: str, start: str, end: str) -> None:
    """Rows of ``new`` replace all stored rows whose ``day`` lies from ``start`` to ``end``, also
    where a day has no row any more.  Other days are neither read nor written; rows of ``new`` that
    belong to one raise ``ValueError``.

    ``new`` is computed twice, so pass a checkpointed frame where that is costly.
    """
    spark = new.sparkSession
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    filled = {r[0] for r in new.select(day).distinct().collect()}
    if any(date is None or not first <= date <= last for date in filled):
        raise ValueError(f"rows to store have a {day} outside {start} to {end}")
    new.repartition(day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(day).parquet(path)
    nothing = spark.createDataFrame([], new.drop(day).schema)
    for i in range((last - first).days + 1):
        date = first + dt.timedelta(days=i)
        folder = f"{path.rstrip('/')}/{day}={date}"
        if date not in filled and folder_exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)


def declare_table(spark: SparkSession, name: str, columns: str, partition_by: Sequence[str] = ()
                  ) -> None:
    """Create the catalog table ``name`` with ``columns`` (as in ``CREATE TABLE``) if it is missing."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic'){parts}")


def insert_select(spark: SparkSession, table: str, query: str) -> None:
    """Put the rows of a SQL query into a table of :func:`declare_table`, matched by column name.

    They replace the partitions they fall into, or all rows of a table without partitions, so that
    running the query again leaves the same rows.
    """
    spark.sql(query).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
