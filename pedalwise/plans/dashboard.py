"""Datasets behind the marketing dashboard, all derived from the Gold table.

Each works on Gold's group rows, which are already far fewer than rentals; the per-day and
per-city sums use partial aggregation, so even a city holding most rentals is pre-summed in
every task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators.ordering import asc_last, sort_rows, top_k
from pedalwise.plans.gold import gold_daily_activity, gold_sql
from pedalwise.session import warehouse_root
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.tables import RawTables


def rentals_per_day(gold: DataFrame) -> DataFrame:
    """Total rentals per day present in Gold, in date order (days without rows are absent)."""
    daily = gold.groupBy("rental_date").agg(F.sum("total_rentals").cast("bigint").alias("total_rentals"))
    return sort_rows(daily, ["rental_date"])


def top_cities(gold: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with the most rentals, ties broken by name (code-point order, NULL last)."""
    per_city = gold.groupBy("city_name").agg(F.sum("total_rentals").cast("bigint").alias("total_rentals"))
    ranked = top_k(per_city, [F.desc("total_rentals"), asc_last("city_name")], k)
    return ranked.select("rank", "city_name", "total_rentals")


def duration_by_city(gold: DataFrame) -> DataFrame:
    """Per city: the plain mean of Gold averages and the rentals-weighted mean (unrounded).

    Gold averages carry exactly two decimals, so both means are computed from integer
    hundredths: exact sums and one division each, which makes the result independent of the
    order in which rows are summed. User counts are never summed across groups, as one rider can
    appear in many.
    """
    hundredths = F.round(F.col("average_duration_minutes") * F.lit(100)).cast("long")
    return (gold.groupBy("city_name")
            .agg(F.sum(hundredths).alias("_sum"), F.count(F.lit(1)).alias("_groups"),
                 F.sum(hundredths * F.col("total_rentals")).alias("_weighted"),
                 F.sum("total_rentals").alias("_rentals"))
            .select("city_name",
                    (F.col("_sum") / (F.col("_groups") * F.lit(100.0))).alias("mean_group_average"),
                    F.when(F.col("_rentals") != 0, F.col("_weighted") / (F.col("_rentals") * F.lit(100.0)))
                     .alias("weighted_average_duration")))


DASHBOARD_DATASETS = {
    "rentals_per_day": rentals_per_day,
    "top_cities": top_cities,
    "duration_by_city": duration_by_city,
}


def refresh_dashboard(spark: SparkSession, gold: DataFrame, area: OutputArea) -> DataFrame:
    """Write the three dashboard datasets as one new snapshot replacing the previous one.

    Gold is checkpointed first so the three writes reuse it instead of rebuilding it three
    times; the checkpoint goes to the session's shared checkpoint folder.
    """
    from pedalwise.session import checkpoint_root

    checkpoint_root(spark)
    stable = gold.checkpoint(eager=True)
    run = area.start_run()
    run.write_all({name: build(stable) for name, build in DASHBOARD_DATASETS.items()})
    return run.commit().select(F.col("table_name").alias("dataset"), "row_count")


def dashboard_area(spark: SparkSession) -> OutputArea:
    return OutputArea(spark, f"{warehouse_root(spark)}/pedalwise/dashboard")


# --- runners -----------------------------------------------------------------------------------

def run_rentals_per_day(spark: SparkSession, source: str) -> DataFrame:
    return rentals_per_day(gold_daily_activity(RawTables(spark, source)))


def run_top_cities(spark: SparkSession, source: str) -> DataFrame:
    return top_cities(gold_daily_activity(RawTables(spark, source)))


def run_duration_by_city(spark: SparkSession, source: str) -> DataFrame:
    return duration_by_city(gold_daily_activity(RawTables(spark, source)))


def run_marketing_dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite the three dashboard datasets from Gold; returns each dataset's row count."""
    gold = gold_daily_activity(RawTables(spark, source))
    return refresh_dashboard(spark, gold, dashboard_area(spark))


# --- reference SQL (DuckDB) --------------------------------------------------------------------


RENTALS_PER_DAY_SQL = gold_sql(
    "SELECT rental_date, CAST(SUM(total_rentals) AS BIGINT) AS total_rentals FROM gold "
    "GROUP BY rental_date ORDER BY rental_date")
TOP_CITIES_SQL = gold_sql(
    "SELECT CAST(row_number() OVER (ORDER BY total_rentals DESC, city_name ASC NULLS LAST) AS INTEGER) AS rank, "
    "city_name, total_rentals FROM (SELECT city_name, CAST(SUM(total_rentals) AS BIGINT) AS total_rentals "
    "FROM gold GROUP BY city_name) ORDER BY rank LIMIT 3")
DURATION_BY_CITY_SQL = gold_sql(
    "SELECT city_name, CAST(SUM(c) AS DOUBLE) / (COUNT(*) * 100.0) AS mean_group_average, "
    "CASE WHEN SUM(total_rentals) <> 0 THEN CAST(SUM(c * total_rentals) AS DOUBLE) / (SUM(total_rentals) * 100.0) END "
    "AS weighted_average_duration "
    "FROM (SELECT *, CAST(ROUND(average_duration_minutes * 100) AS BIGINT) AS c FROM gold) GROUP BY city_name")
