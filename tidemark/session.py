"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (runtime broadcast of small
# sides, partition coalescing, skew splitting), and lenient duplicate keys in parsed JSON.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of :data:`RECOMMENDED_CONF` to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or ``None`` when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)
