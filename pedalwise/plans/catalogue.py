"""A profile of every column of the raw tables, for the data catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.functions.text import strip_unicode_space
from pedalwise.sources.tables import WAREHOUSE_TABLES, RawTables

PROFILED_TABLES = (*WAREHOUSE_TABLES, "daily_activity_summary_old")


def _comparable(field: T.StructField) -> Column:
    """The value as bytes that are equal exactly for equal values; long ones as their digest."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0).cast(field.dataType)  # -0.0 becomes 0.0
    text = value.cast("string")
    return F.when(F.length(text) <= 32, F.encode(text, "UTF-8")).otherwise(
        F.concat(F.lit(b"\0"), F.unhex(F.sha2(text, 512))))


def _column_values(table: str, df: DataFrame) -> DataFrame:
    """One row per row and column: ``table_name, position, value, blank``."""
    def blank(field: T.StructField) -> Column:
        if not isinstance(field.dataType, T.StringType):
            return F.lit(False)
        return F.coalesce(strip_unicode_space(F.col(f"`{field.name}`")) == "", F.lit(False))
    cells = [F.struct(F.lit(i).alias("position"), _comparable(f).alias("value"), blank(f).alias("blank"))
             for i, f in enumerate(df.schema, 1)]
    return df.select(F.inline(F.array(*cells))).select(F.lit(table).alias("table_name"), "position", "value", "blank")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: rows, NULLs, blank texts, distinct values, and rows with the most frequent value.

    All columns of all tables are counted together, as one list of values that is summed up in every task
    before it is shuffled. Tables without rows still give a row per column.
    """
    spark = next(iter(tables.values())).sparkSession
    values = reduce(DataFrame.union, (_column_values(name, df) for name, df in tables.items()))
    counted = values.groupBy("table_name", "position", "value", "blank").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    profile = counted.groupBy("table_name", "position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~present, F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank_count"), F.count_if(present).alias("distinct_count"),
        F.max(F.when(present, F.col("n"))).alias("top_count"))
    columns = spark.createDataFrame([(name, i, c) for name, df in tables.items() for i, c in enumerate(df.columns, 1)],
                                    "table_name STRING, position INT, column_name STRING")
    return columns.join(profile, ["table_name", "position"], "left").select(
        "table_name", "position", "column_name",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c)
          for c in ("row_count", "null_count", "blank_count", "distinct_count", "top_count")))


def raw_column_profile(raw: RawTables) -> DataFrame:
    """The profile of all columns of the twelve raw warehouse tables."""
    return profile_columns({name: raw.read(name) for name in PROFILED_TABLES})


def run_raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    return raw_column_profile(RawTables(spark, source))


def raw_column_profile_sql() -> str:
    from pedalwise.sources.tables import RAW_SCHEMAS

    def profile(table: str, position: int, field: T.StructField) -> str:
        blank = (rf"COUNT(*) FILTER (regexp_full_match({field.name}, '[\s\x0B\x{{85}}\p{{Z}}]*'))"
                 if isinstance(field.dataType, T.StringType) else "0")
        return f"""
SELECT '{table}' AS table_name, CAST({position} AS INTEGER) AS position, '{field.name}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT({field.name}) AS null_count, CAST({blank} AS BIGINT) AS blank_count,
       COUNT(DISTINCT {field.name}) AS distinct_count,
       CAST(COALESCE((SELECT MAX(n) FROM (SELECT COUNT({field.name}) AS n FROM {table} GROUP BY {field.name})), 0) AS BIGINT) AS top_count
FROM {table}"""
    return " UNION ALL ".join(profile(t, i, f) for t in PROFILED_TABLES for i, f in enumerate(RAW_SCHEMAS[t], 1))


RAW_COLUMN_PROFILE_SQL = raw_column_profile_sql()
