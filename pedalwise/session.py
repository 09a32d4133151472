"""Session helpers: sensible defaults and the shared folders jobs write to."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pedalwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and a UTC session time zone.

    Timestamps in this project carry no time zone, but a fixed session zone keeps any
    conversion to or from zoned timestamps repeatable across machines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _qualify(path: str) -> str:
    return path.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the warehouse directory is
    used and registered, so ``DataFrame.checkpoint`` and streaming queries have a shared,
    reliable place to write to.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = posixpath.join(_qualify(warehouse_root(spark)), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return _qualify(root)


def warehouse_root(spark: SparkSession) -> str:
    """The folder where jobs store tables: the session's ``spark.sql.warehouse.dir``."""
    return _qualify(spark.conf.get("spark.sql.warehouse.dir"))
