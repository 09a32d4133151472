"""Gold layer: daily rental activity per city, start station, bike type and plan.

The Gold table is built from the six raw tables it needs, each cleaned by its Silver rule, then
joined (see ``operators.joins.enrich_rentals``) and aggregated in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import rounded_mean_minutes, total_micros
from pedalwise.operators.joins import enrich_rentals
from pedalwise.operators.ordering import preview
from pedalwise.plans import silver
from pedalwise.plans.silver import (
    SILVER_BIKES_CTE, SILVER_CITIES_CTE, SILVER_RENTALS_CTE, SILVER_STATIONS_CTE,
    SILVER_SUBSCRIPTIONS_CTE, SILVER_USERS_CTE, with_ctes,
)
from pedalwise.session import checkpoint_root, warehouse_root
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.tables import RawTables

GOLD_KEYS = ["rental_date", "city_name", "station_name", "bike_type", "subscription_type"]
GOLD_TABLE = "gold_daily_activity"
GOLD_COLUMNS = GOLD_KEYS + ["total_rentals", "average_duration_minutes", "unique_users"]
GROUPING_TASKS_PER_SPLIT = 16


def enriched_from_raw(raw: RawTables) -> DataFrame:
    """Silver rentals joined to bike, start station, city, user and plan (internal columns kept)."""
    return enrich_rentals(
        silver.silver_rentals(raw.bike_rentals),
        silver.silver_bikes(raw.bikes),
        silver.silver_stations(raw.bike_stations, raw.cities),
        silver.silver_cities(raw.cities),
        silver.silver_users(raw.user_accounts),
        silver.silver_subscriptions(raw.subscriptions),
    )


def enriched_rentals(raw: RawTables) -> DataFrame:
    """The joined detail rows behind Gold, one per matching combination."""
    return enriched_from_raw(raw).select("id", "user_id", "start_time", "duration_minutes",
                                         "bike_type", "station_name", "city_name",
                                         "subscription_type")


def grouping_tasks(rentals: DataFrame) -> int:
    """Over how many tasks to group the rentals of a stored table.

    Most groups have one or two rentals, so grouping holds nearly every row in memory. The number
    follows the splits in which the table is read, as these have a largest size; so a task's share
    stays the same however large the table gets. No job runs for it.
    """
    return GROUPING_TASKS_PER_SPLIT * max(1, rentals.rdd.getNumPartitions())


def gold_aggregate(enriched: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate joined rentals into Gold, in ``tasks`` tasks if given (see ``grouping_tasks``).

    total_rentals counts rows with a rental id; the mean duration is computed exactly from the
    summed microseconds of all the group's rows and rounded half up to two places; unique_users
    is an exact distinct count. A group is one day at one station, so even the hub's groups are small.
    """
    dated = enriched.withColumn("rental_date", F.to_date("start_time"))
    if tasks:
        dated = dated.repartition(tasks, *GOLD_KEYS)
    grouped = (dated.groupBy(*GOLD_KEYS)
               .agg(F.count("id").alias("total_rentals"),
                    total_micros("duration_micros").alias("_sum_micros"),
                    F.count(F.lit(1)).alias("_rows"),
                    F.count_distinct("user_id").alias("unique_users")))
    return grouped.select(*GOLD_KEYS, "total_rentals",
                          rounded_mean_minutes("_sum_micros", "_rows").alias("average_duration_minutes"),
                          "unique_users")


def gold_daily_activity(raw: RawTables) -> DataFrame:
    return gold_aggregate(enriched_from_raw(raw), grouping_tasks(raw.bike_rentals))


def gold_area(spark: SparkSession) -> OutputArea:
    return OutputArea(spark, f"{warehouse_root(spark)}/pedalwise/gold")


def build_and_store_gold(spark: SparkSession, source: str, area: OutputArea | None = None) -> DataFrame:
    """Build Gold from the raw tables, publish it as a fresh snapshot and return the stored rows."""
    area = area or gold_area(spark)
    run = area.start_run()
    path = run.write(GOLD_TABLE, gold_daily_activity(RawTables(spark, source)))
    run.commit()
    return spark.read.parquet(path)


def gold_join_loss(raw: RawTables) -> DataFrame:
    """Why Silver rentals fail to reach Gold, by the first failing join, and what the rest produce.

    Each reason is a semi/anti-join test against a distinct key set, so no step multiplies
    rentals: ``no_bike`` (no Silver bike with its id), ``no_station`` (no surviving Silver
    station), ``no_city`` (none of its stations' cities is a Silver city), ``no_user``,
    ``no_subscription``, else ``kept``. ``joined_rows`` of kept rentals is the number of rows
    they produce in the enrichment, computed from per-key match counts.
    """
    spark = raw.spark
    rentals = silver.silver_rentals(raw.bike_rentals)
    bikes = silver.silver_bikes(raw.bikes)
    stations = silver.silver_stations(raw.bike_stations, raw.cities)
    cities = silver.silver_cities(raw.cities)
    users = silver.silver_users(raw.user_accounts)
    plans = silver.silver_subscriptions(raw.subscriptions)

    # Matches per key: how many rows each key produces on that side of the join chain.
    bike_n = bikes.groupBy("bike_id").agg(F.count(F.lit(1)).alias("_bike_n"))
    city_n = cities.groupBy("city_id").agg(F.count(F.lit(1)).alias("_city_n"))
    station_n = (stations.groupBy(F.col("station_id").alias("station_start_id"), "city_id")
                 .agg(F.count(F.lit(1)).alias("_st_rows"))
                 .join(city_n, "city_id", "left")
                 .groupBy("station_start_id")
                 .agg(F.count(F.lit(1)).alias("_st_any"),
                      F.sum(F.col("_st_rows") * F.coalesce("_city_n", F.lit(0))).alias("_st_n")))
    plan_n = plans.groupBy("sub_id").agg(F.count(F.lit(1)).alias("_plan_n"))
    user_n = (users.groupBy("user_id", "sub_id").agg(F.count(F.lit(1)).alias("_u_rows"))
              .join(plan_n, "sub_id", "left")
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("_u_any"),
                   F.sum(F.col("_u_rows") * F.coalesce("_plan_n", F.lit(0))).alias("_u_n")))

    # Joined to stored counts, large partitions of a hub, a heavy rider or NULL ids can be split at run
    # time; an aggregation between the shuffle and the join would prevent it.
    checkpoint_root(spark)
    bike_n, station_n, user_n = (counts.checkpoint() for counts in (bike_n, station_n, user_n))
    tagged = (rentals.select("bike_id", "station_start_id", "user_id")
              .join(bike_n, "bike_id", "left")
              .join(station_n, "station_start_id", "left")
              .join(user_n, "user_id", "left"))
    reason = (F.when(F.col("_bike_n").isNull(), "no_bike")
               .when(F.col("_st_any").isNull(), "no_station")
               .when(F.col("_st_n") == 0, "no_city")
               .when(F.col("_u_any").isNull(), "no_user")
               .when(F.col("_u_n") == 0, "no_subscription")
               .otherwise("kept"))
    produced = F.col("_bike_n") * F.col("_st_n") * F.col("_u_n")
    counts = (tagged.withColumn("reason", reason)
              .groupBy("reason")
              .agg(F.count(F.lit(1)).alias("rentals"),
                   F.sum(F.when(F.col("reason") == "kept", produced).otherwise(F.lit(0)))
                    .cast("bigint").alias("joined_rows")))
    reasons = spark.createDataFrame(
        [(r,) for r in ("no_bike", "no_station", "no_city", "no_user", "no_subscription", "kept")],
        "reason STRING")
    return (reasons.join(F.broadcast(counts), "reason", "left")
            .select("reason", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("joined_rows", F.lit(0)).cast("bigint").alias("joined_rows")))


def gold_preview(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` Gold rows in key order, NULLs last."""
    return preview(gold, n, GOLD_KEYS)


# --- runners -----------------------------------------------------------------------------------

def run_enriched_rentals(spark: SparkSession, source: str) -> DataFrame:
    return enriched_rentals(RawTables(spark, source))


def run_gold_daily_activity(spark: SparkSession, source: str) -> DataFrame:
    """Build, store and publish the Gold table; returns the stored rows."""
    return build_and_store_gold(spark, source)


def run_gold_join_loss(spark: SparkSession, source: str) -> DataFrame:
    return gold_join_loss(RawTables(spark, source))


def run_gold_preview(spark: SparkSession, source: str) -> DataFrame:
    return gold_preview(gold_daily_activity(RawTables(spark, source)))


# --- reference SQL (DuckDB) --------------------------------------------------------------------


ENRICHED_CTE = """
enriched AS (
  SELECT r.id, r.user_id, r.start_time, r.duration_minutes, r.duration_micros, b.bike_type,
         s.station_name, c.city_name, p.sub_type AS subscription_type
  FROM silver_rentals r
  JOIN silver_bikes b ON r.bike_id = b.bike_id
  JOIN silver_stations s ON r.station_start_id = s.station_id
  JOIN silver_cities c ON s.city_id = c.city_id
  JOIN silver_users u ON r.user_id = u.user_id
  JOIN silver_subscriptions p ON u.sub_id = p.sub_id
)"""

GOLD_CTE = """
gold AS (
  SELECT CAST(start_time AS DATE) AS rental_date, city_name, station_name, bike_type, subscription_type,
         COUNT(id) AS total_rentals,
         CAST((SUM(duration_micros) * 100 + 30000000 * COUNT(*)) // (60000000 * COUNT(*)) AS DOUBLE) / 100
           AS average_duration_minutes,
         COUNT(DISTINCT user_id) AS unique_users
  FROM enriched GROUP BY ALL
)"""

ENRICHED_CTES = (SILVER_RENTALS_CTE, SILVER_BIKES_CTE, SILVER_STATIONS_CTE, SILVER_CITIES_CTE,
                 SILVER_USERS_CTE, SILVER_SUBSCRIPTIONS_CTE, ENRICHED_CTE)


def gold_sql(select: str) -> str:
    """A statement over the ``gold`` relation (and ``enriched``), with all CTEs in front."""
    return with_ctes(*ENRICHED_CTES, GOLD_CTE) + select


ENRICHED_RENTALS_SQL = with_ctes(*ENRICHED_CTES) + (
    "SELECT id, user_id, start_time, duration_minutes, bike_type, station_name, city_name, "
    "subscription_type FROM enriched")
GOLD_DAILY_ACTIVITY_SQL = gold_sql("SELECT * FROM gold")
GOLD_PREVIEW_SQL = gold_sql(
    "SELECT * FROM gold ORDER BY rental_date, city_name, station_name, bike_type, subscription_type "
    "NULLS LAST LIMIT 10")
