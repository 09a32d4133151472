"""Named tables: publish stored files as ``schema.table`` in the session's catalog, and read them back.

SQL users and dashboard tools look tables up by name. A publication points the names at files that are
complete, and only then. The tables are external, so replacing one swaps a catalog entry and never deletes
a file, and readers of the earlier files can finish. Whether names outlive the session is up to the catalog
that the session uses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.sources.tables import RAW_SCHEMAS, RawTables, check_columns

_MARK = "Published by pedalwise; every publication replaces this table."


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def publish_tables(spark: SparkSession, schema: str, paths: Mapping[str, str]) -> None:
    """Make the Parquet folders ``paths`` the published tables of ``schema``, which is created if need be.

    Tables of an earlier publication are replaced, those missing from ``paths`` included. A table of the same
    name that was not published here raises ``ValueError`` before anything changes. If the job stops half-way,
    running it again completes the set.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(schema)}")
    present = {t.name.lower(): t.description for t in spark.catalog.listTables(_quoted(schema)) if not t.isTemporary}
    foreign = sorted(name for name in paths if present.get(name.lower(), _MARK) != _MARK)
    if foreign:
        raise ValueError(f"{schema} holds tables of other owners under these names: {', '.join(foreign)}")
    new = {name.lower(): (name, path) for name, path in paths.items()}
    for name in sorted({n for n, mark in present.items() if mark == _MARK} | set(new)):
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(schema, name)}")
        if name in new:
            spark.catalog.createTable(_quoted(schema, new[name][0]), path=new[name][1], source="parquet", description=_MARK)


def named_table(spark: SparkSession, schema: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read ``schema.name`` from the catalog, with the columns of ``declared`` if given.

    A declared column that the table lacks raises ``ValueError``.
    """
    table = spark.table(_quoted(schema, name))
    if declared is None:
        return table
    check_columns(f"{schema}.{name}", table.columns, declared)
    return table.select([F.col(_quoted(f.name)).cast(f.dataType).alias(f.name) for f in declared])


def describe_tables(spark: SparkSession, schema: str, names: Sequence[str]) -> DataFrame:
    """One row per column of the named tables: ``table_name, position, column_name, data_type, row_count``."""
    rows = []
    for name in names:
        table = named_table(spark, schema, name)
        count = table.count()
        rows += [(name, i, f.name, f.dataType.simpleString(), count) for i, f in enumerate(table.schema, 1)]
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, data_type STRING, row_count BIGINT")


def raw_tables(spark: SparkSession, schema: str) -> RawTables:
    """The raw tables stored as ``schema.<name>``, for every job that takes ``RawTables``."""
    return RawTables(spark, schema, lambda name: named_table(spark, schema, name, RAW_SCHEMAS.get(name)))
