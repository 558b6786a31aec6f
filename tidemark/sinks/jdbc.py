"""Relational targets over JDBC: idempotent appends and newer-wins upserts.

Rows go to a staging table with Spark's JDBC writer (parallel, one connection per task), then
one statement run on the Spark driver moves them into the target inside the database:
``INSERT ... WHERE NOT EXISTS`` for appends, ``MERGE`` for upserts.  Replaying a batch
therefore leaves the target unchanged.  The database's JDBC driver must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _match(keys: Sequence[str], left: str = "t", right: str = "s") -> str:
    return " AND ".join(f"{left}.{k} = {right}.{k}" for k in keys)


def insert_missing_sql(target: str, staging: str, columns: Sequence[str],
                       keys: Sequence[str]) -> str:
    cols = ", ".join(columns)
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {_match(keys)})")


def merge_newer_sql(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                    order: Sequence[str]) -> str:
    """``MERGE`` that inserts new keys and replaces a row only with a strictly newer one
    (``order`` compared lexicographically)."""
    newer = []
    for i, col in enumerate(order):
        equal = " AND ".join(f"s.{c} = t.{c}" for c in order[:i])
        newer.append(f"({equal + ' AND ' if equal else ''}s.{col} > t.{col})")
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {_match(keys)} "
            f"WHEN MATCHED AND ({' OR '.join(newer)}) THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def execute(df: DataFrame, url: str, statement: str, properties: dict | None = None) -> None:
    """Run one statement against the database from the Spark driver's JVM."""
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def jdbc_append(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: dict | None = None, staging: str | None = None) -> None:
    """Append rows whose key the target does not hold yet."""
    staging = staging or f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    execute(df, url, insert_missing_sql(table, staging, df.columns, keys), properties)


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str],
                order: Sequence[str], properties: dict | None = None,
                staging: str | None = None) -> None:
    """Insert new keys and replace rows only with newer ones (by ``order``)."""
    staging = staging or f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    execute(df, url, merge_newer_sql(table, staging, df.columns, keys, order), properties)
