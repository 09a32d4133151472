"""Riders who stay away: active in one quarter and without any rental in the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators.aggregation import share_pct
from pedalwise.plans.silver import (
    SILVER_RENTALS_CTE, SILVER_STATIONS_CTE, SILVER_USERS_CTE, silver_rentals, silver_stations, silver_users, with_ctes,
)
from pedalwise.sources.tables import RawTables


def rider_churn(raw: RawTables) -> DataFrame:
    """Active and lost riders per quarter, plan and city of the start station.

    A rider is lost if no rental of theirs starts anywhere in the next quarter. Quarters without rentals in
    the next one are left out, as nobody can tell yet who left.
    """
    trips = silver_rentals(raw.bike_rentals).select(
        "user_id", "station_start_id", F.trunc("start_time", "quarter").alias("quarter_start"))
    # Rentals shrink to one row per rider, quarter and station before anything is joined.
    active = trips.where("user_id IS NOT NULL AND station_start_id IS NOT NULL").distinct()
    stations = silver_stations(raw.bike_stations, raw.cities).select(F.col("station_id").alias("station_start_id"), "city_id")
    riders = silver_users(raw.user_accounts).select("user_id", "sub_id").distinct()
    earlier = F.add_months("quarter_start", -3).alias("quarter_start")
    returned = trips.where("user_id IS NOT NULL").select("user_id", earlier).distinct().withColumn("returned", F.lit(True))
    followed = trips.select(earlier).distinct()
    seen = (active.join(stations, "station_start_id").select("user_id", "quarter_start", "city_id").distinct()
            .join(followed, "quarter_start", "left_semi")
            .join(returned, ["user_id", "quarter_start"], "left").join(riders, "user_id"))
    return (seen.groupBy("quarter_start", "sub_id", "city_id")
            .agg(F.count("*").alias("active_riders"), F.count_if(F.col("returned").isNull()).alias("churned_riders"))
            .withColumn("churn_pct", share_pct("churned_riders", "active_riders")))


def run_rider_churn(spark: SparkSession, source: str) -> DataFrame:
    return rider_churn(RawTables(spark, source))


RIDER_CHURN_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_STATIONS_CTE, SILVER_USERS_CTE) + """
SELECT quarter_start, sub_id, city_id, COUNT(DISTINCT user_id) AS active_riders,
       COUNT(DISTINCT CASE WHEN NOT back THEN user_id END) AS churned_riders,
       CAST(COUNT(DISTINCT CASE WHEN NOT back THEN user_id END) AS DOUBLE) / COUNT(DISTINCT user_id) * 100 AS churn_pct
FROM (SELECT CAST(date_trunc('quarter', r.start_time) AS DATE) AS quarter_start, u.sub_id, s.city_id, r.user_id,
             (r.user_id, date_trunc('quarter', r.start_time)) IN (
               SELECT (user_id, date_trunc('quarter', start_time) - INTERVAL 3 MONTH) FROM silver_rentals
               WHERE user_id IS NOT NULL) AS back
      FROM silver_rentals r JOIN silver_stations s ON s.station_id = r.station_start_id
      JOIN silver_users u ON u.user_id = r.user_id)
WHERE quarter_start IN (SELECT CAST(date_trunc('quarter', start_time) - INTERVAL 3 MONTH AS DATE) FROM silver_rentals)
GROUP BY ALL"""
