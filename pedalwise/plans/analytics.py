"""Analytical datasets over the cleaned tables: usage, demand, fleet, stations and riders.

Every job starts from the Silver rules (or Gold), aggregates with Spark's partial aggregation
(map-side combine, so hot keys such as the hub station are pre-summed in every task) and only
joins after reducing wherever the semantics allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.functions.temporal import MICROS_PER_MINUTE, duration_micros, exact_mean_minutes, total_micros
from pedalwise.operators.aggregation import share_pct, with_grand_total
from pedalwise.operators.asof import asof_lookup, latest_first
from pedalwise.operators.ordering import asc_last, top_k, top_k_per_group
from pedalwise.plans import silver
from pedalwise.plans.gold import ENRICHED_CTES, enriched_from_raw, gold_daily_activity, gold_sql
from pedalwise.plans.silver import (
    SILVER_ARCHIVE_CTE, SILVER_BIKES_CTE, SILVER_CAMPAIGNS_CTE,
    SILVER_MAINTENANCE_CTE, SILVER_RENTALS_CTE, SILVER_SESSIONS_CTE, SILVER_STATIONS_CTE,
    SILVER_USERS_CTE, SILVER_WEATHER_CTE, with_ctes,
)
from pedalwise.session import checkpoint_root
from pedalwise.sources.tables import RawTables

# Upper bound on distinct calendar days (years 1 to 9999), which makes a per-day table safe
# to broadcast whatever the data volume.
MAX_CALENDAR_DAYS = 3_652_059


def _rentals_with_micros(raw: RawTables) -> DataFrame:
    return silver.silver_rentals(raw.bike_rentals).withColumn(
        "duration_micros", duration_micros("start_time", "end_time"))


def year_over_year_monthly_rentals(raw: RawTables) -> DataFrame:
    """Monthly rentals (current and archive pooled) against the same month a year earlier."""
    trips = (silver.silver_rentals(raw.bike_rentals).select("start_time")
             .unionByName(silver.silver_rental_archive(raw.rentals_archive_2022).select("start_time")))
    # One row per month; checkpointed because it is joined to itself (one pass over the trips).
    checkpoint_root(raw.spark)
    monthly = (trips.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("rentals")).checkpoint())
    earlier = monthly.select(F.add_months("month", 12).alias("month"),
                             F.col("rentals").alias("previous_year_rentals"))
    return (monthly.join(earlier, "month", "left")
            .select("month", "rentals",
                    F.coalesce("previous_year_rentals", F.lit(0)).alias("previous_year_rentals"))
            .withColumn("change_pct",
                        F.when(F.col("previous_year_rentals") != 0,
                               (F.col("rentals") - F.col("previous_year_rentals")).cast("double")
                               / F.col("previous_year_rentals") * F.lit(100.0))))


def top_bikes_by_usage(raw: RawTables, k: int = 10) -> DataFrame:
    """The ``k`` bikes with the most rentals (ties: smaller id) and their riding minutes."""
    per_bike = (_rentals_with_micros(raw).where(F.col("bike_id").isNotNull())
                .groupBy("bike_id")
                .agg(F.count(F.lit(1)).alias("rentals"), total_micros("duration_micros").alias("_micros")))
    ranked = top_k(per_bike, [F.desc("rentals"), F.asc("bike_id")], k)
    return ranked.select("rank", "bike_id", "rentals",
                         (F.col("_micros") / F.lit(float(MICROS_PER_MINUTE))).alias("total_minutes"))


def maintenance_cost_by_bike_type(raw: RawTables) -> DataFrame:
    """Tickets, distinct bikes, total cost and tickets per bike, per standardised bike type."""
    tickets = silver.silver_maintenance(raw.bike_maintenance_logs).select("bike_id", "cost_eur")
    bikes = silver.silver_bikes(raw.bikes).select("bike_id", "bike_type")
    return (tickets.join(bikes, "bike_id")
            .groupBy("bike_type")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_distinct("bike_id").alias("distinct_bikes"),
                 F.sum("cost_eur").alias("total_cost_eur"))
            .withColumn("tickets_per_bike",
                        F.col("tickets").cast("double") / F.col("distinct_bikes")))


def daily_weather_vs_rentals(raw: RawTables) -> DataFrame:
    """Rentals per (day, city) next to that day's mean temperature and total precipitation.

    Rentals are first reduced to (day, start station) counts, then joined to stations, so the
    join sees one row per station-day instead of one per trip.
    """
    per_station_day = (silver.silver_rentals(raw.bike_rentals)
                       .groupBy(F.to_date("start_time").alias("day"), "station_start_id")
                       .agg(F.count(F.lit(1)).alias("_n")))
    stations = silver.silver_stations(raw.bike_stations, raw.cities).select(
        F.col("station_id").alias("station_start_id"), "city_id")
    rentals = (per_station_day.join(stations, "station_start_id")
               .groupBy("day", "city_id").agg(F.sum("_n").cast("bigint").alias("rentals")))
    weather = (silver.silver_weather(raw.weather_forecast_hourly)
               .groupBy(F.to_date("date_time").alias("day"), "city_id")
               .agg(F.avg("temperature_celsius").alias("mean_temperature_celsius"),
                    F.sum("precipitation_mm").alias("total_precipitation_mm")))
    return (rentals.join(weather, ["day", "city_id"], "left")
            .select("day", "city_id", "rentals", "mean_temperature_celsius", "total_precipitation_mm"))


def campaign_period_rentals(raw: RawTables) -> DataFrame:
    """Rentals on the days of each campaign, and per day, using prefix sums over a calendar.

    Rentals are reduced to a per-day count and laid on a dense calendar spanning every rental
    day and campaign date, with a running total. Each campaign then needs two equality lookups
    (running total at its last day and just before its first day) instead of a range join. The
    calendar has at most one row per calendar day -- a bound independent of data volume -- and
    is broadcast.

    The per-day counts are checkpointed: they feed both the calendar's span and its running
    total, and the checkpoint keeps that to a single pass over the rentals.
    """
    checkpoint_root(raw.spark)
    daily = (silver.silver_rentals(raw.bike_rentals)
             .groupBy(F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
             .checkpoint())
    campaigns = silver.silver_campaigns(raw.marketing_campaigns)
    dates = (daily.select("day")
             .unionByName(campaigns.select(F.col("start_date").alias("day")))
             .unionByName(campaigns.select(F.col("end_date").alias("day"))))
    span = dates.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = (span.where(F.col("_first").isNotNull())
                .select(F.explode(F.sequence("_first", "_last")).alias("day"))
                .join(daily, "day", "left")
                .withColumn("_n", F.coalesce("_n", F.lit(0)))
                .withColumn("_cum", F.sum("_n").over(running))
                .withColumn("_before", F.col("_cum") - F.col("_n"))
                .select("day", "_cum", "_before"))
    # At most one row per calendar day between the first and last date (MAX_CALENDAR_DAYS for
    # any valid dates), so the broadcast is bounded by construction; a runtime count would cost
    # an extra pass over the rentals.
    calendar = F.broadcast(calendar)
    first = calendar.select(F.col("day").alias("start_date"), F.col("_before").alias("_lo_before"))
    last = calendar.select(F.col("day").alias("end_date"), F.col("_cum").alias("_hi_cum"))
    valid = F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    rentals = F.when(valid, F.col("_hi_cum") - F.col("_lo_before")).otherwise(F.lit(0)).cast("bigint")
    days = F.datediff("end_date", "start_date") + F.lit(1)
    return (campaigns.join(first, "start_date", "left").join(last, "end_date", "left")
            .withColumn("rentals", rentals)
            .select("campaign_id", "campaign_name", "start_date", "end_date", "budget_eur", "rentals",
                    F.when(valid, F.col("rentals").cast("double") / days).alias("rentals_per_day")))


AGE_BANDS = ((18, "<18"), (25, "18-24"), (35, "25-34"), (50, "35-49"), (65, "50-64"))


def age_in_years(birthdate: str, on_day) -> F.Column:
    """Whole years from ``birthdate`` to ``on_day``: one less before that year's birthday."""
    b, d = F.col(birthdate), on_day
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))


def age_band(age) -> F.Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def rentals_by_age_band(raw: RawTables) -> DataFrame:
    """Rentals, riders and mean minutes per (age band at rental, plan)."""
    rentals = _rentals_with_micros(raw).select("user_id", "start_time", "duration_micros")
    users = silver.silver_users(raw.user_accounts).select("user_id", "birthdate", "sub_id")
    joined = rentals.join(users, "user_id")
    band = age_band(age_in_years("birthdate", F.to_date("start_time")))
    return (joined.withColumn("age_band", band)
            .groupBy("age_band", "sub_id")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.count_distinct("user_id").alias("riders"),
                 total_micros("duration_micros").alias("_micros"))
            .select("age_band", "sub_id", "rentals", "riders",
                    exact_mean_minutes("_micros", "rentals").alias("average_duration_minutes")))


def device_usage_share(raw: RawTables) -> DataFrame:
    """Sessions, share of all sessions and summed duration per device type."""
    per_device = (silver.silver_sessions(raw.user_session_logs)
                  .groupBy("device_type")
                  .agg(F.count(F.lit(1)).alias("sessions"),
                       F.sum("duration_seconds").cast("bigint").alias("total_duration_seconds")))
    return (with_grand_total(per_device, "sessions", "_all")
            .select("device_type", "sessions", share_pct("sessions", "_all").alias("share_pct"),
                    "total_duration_seconds"))


def station_flow_matrix(raw: RawTables) -> DataFrame:
    """Trips and exact mean minutes per (start station, end station) pair."""
    return (_rentals_with_micros(raw)
            .where(F.col("station_start_id").isNotNull() & F.col("station_end_id").isNotNull())
            .groupBy("station_start_id", "station_end_id")
            .agg(F.count(F.lit(1)).alias("trips"), total_micros("duration_micros").alias("_micros"))
            .select("station_start_id", "station_end_id", "trips",
                    exact_mean_minutes("_micros", "trips").alias("average_duration_minutes")))


def top_stations_per_city(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` start stations with the most rentals in each city (ties: name, NULL last)."""
    per_station = (gold.groupBy("city_name", "station_name")
                   .agg(F.sum("total_rentals").cast("bigint").alias("total_rentals")))
    ranked = top_k_per_group(per_station, ["city_name"],
                             [F.desc("total_rentals"), asc_last("station_name")], k)
    return ranked.select("city_name", "rank", "station_name", "total_rentals")


def usage_by_bike_type(enriched: DataFrame) -> DataFrame:
    """Rentals, exact mean minutes and distinct riders per bike type."""
    return (enriched.groupBy("bike_type")
            .agg(F.count("id").alias("rentals"), total_micros("duration_micros").alias("_micros"),
                 F.count(F.lit(1)).alias("_rows"), F.count_distinct("user_id").alias("unique_users"))
            .select("bike_type", "rentals",
                    exact_mean_minutes("_micros", "_rows").alias("average_duration_minutes"),
                    "unique_users"))


def subscription_rentals_by_city(gold: DataFrame) -> DataFrame:
    """Rentals per (city, plan) and their share of the city's rentals."""
    per_plan = (gold.groupBy("city_name", "subscription_type")
                .agg(F.sum("total_rentals").cast("bigint").alias("total_rentals")))
    city_total = F.sum("total_rentals").over(Window.partitionBy("city_name"))
    return per_plan.select("city_name", "subscription_type", "total_rentals",
                           share_pct(F.col("total_rentals"), city_total).alias("share_pct"))


def hourly_demand_by_city(enriched: DataFrame) -> DataFrame:
    """Rentals per (city, hour of day), active days and rentals per active day."""
    return (enriched.groupBy("city_name", F.hour("start_time").alias("hour"))
            .agg(F.count("id").alias("rentals"),
                 F.count_distinct(F.to_date("start_time")).alias("active_days"))
            .withColumn("rentals_per_active_day", F.col("rentals").cast("double") / F.col("active_days")))


def user_activity_summary(raw: RawTables) -> DataFrame:
    """Per rider: rentals, riding minutes, first and last trip start, distinct bikes."""
    return (_rentals_with_micros(raw).where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rentals"), total_micros("duration_micros").alias("_micros"),
                 F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
                 F.count_distinct("bike_id").alias("distinct_bikes"))
            .select("user_id", "rentals",
                    (F.col("_micros") / F.lit(float(MICROS_PER_MINUTE))).alias("total_minutes"),
                    "first_start", "last_start", "distinct_bikes"))


def station_departures_vs_capacity(raw: RawTables) -> DataFrame:
    """Each Silver station's departures against its docks (NULL ratio when capacity is 0)."""
    departures = (silver.silver_rentals(raw.bike_rentals)
                  .where(F.col("station_start_id").isNotNull())
                  .groupBy(F.col("station_start_id").alias("station_id"))
                  .agg(F.count(F.lit(1)).alias("departures")))
    stations = silver.silver_stations(raw.bike_stations, raw.cities)
    return (stations.join(departures, "station_id", "left")
            .select("station_id", "station_name", "city_id", "capacity",
                    F.coalesce("departures", F.lit(0)).alias("departures"))
            .withColumn("departures_per_dock",
                        F.when(F.col("capacity") != 0,
                               F.col("departures").cast("double") / F.col("capacity"))))


def bike_fleet_status_summary(raw: RawTables) -> DataFrame:
    """Silver bike rows and distinct bikes per (standardised type, status)."""
    return (silver.silver_bikes(raw.bikes).groupBy("bike_type", "status")
            .agg(F.count(F.lit(1)).alias("bike_rows"), F.count_distinct("bike_id").alias("distinct_bikes")))


def rental_device_attribution(raw: RawTables) -> DataFrame:
    """Each rental with the device of the rider's latest app session at or before its start.

    Among sessions starting at the same instant the smallest session id wins (NULL last), then
    the smallest device type.
    """
    rentals = (silver.silver_rentals(raw.bike_rentals).where(F.col("user_id").isNotNull())
               .select("id", "user_id", "start_time"))
    sessions = silver.silver_sessions(raw.user_session_logs)
    rank = latest_first("start_time", F.col("session_id").isNull().alias("sid_null"),
                        F.col("session_id").alias("session_id"),
                        F.col("device_type").alias("device_type"))
    found = asof_lookup(rentals, sessions, "user_id", "start_time", "start_time", rank)
    return found.select("id", "user_id", "start_time",
                        F.col("_best.session_id").alias("session_id"),
                        F.col("_best.device_type").alias("device_type"))


# --- runners -----------------------------------------------------------------------------------

def run_year_over_year_monthly_rentals(spark: SparkSession, source: str) -> DataFrame:
    return year_over_year_monthly_rentals(RawTables(spark, source))


def run_top_bikes_by_usage(spark: SparkSession, source: str) -> DataFrame:
    return top_bikes_by_usage(RawTables(spark, source))


def run_maintenance_cost_by_bike_type(spark: SparkSession, source: str) -> DataFrame:
    return maintenance_cost_by_bike_type(RawTables(spark, source))


def run_daily_weather_vs_rentals(spark: SparkSession, source: str) -> DataFrame:
    return daily_weather_vs_rentals(RawTables(spark, source))


def run_campaign_period_rentals(spark: SparkSession, source: str) -> DataFrame:
    return campaign_period_rentals(RawTables(spark, source))


def run_rentals_by_age_band(spark: SparkSession, source: str) -> DataFrame:
    return rentals_by_age_band(RawTables(spark, source))


def run_device_usage_share(spark: SparkSession, source: str) -> DataFrame:
    return device_usage_share(RawTables(spark, source))


def run_station_flow_matrix(spark: SparkSession, source: str) -> DataFrame:
    return station_flow_matrix(RawTables(spark, source))


def run_top_stations_per_city(spark: SparkSession, source: str) -> DataFrame:
    return top_stations_per_city(gold_daily_activity(RawTables(spark, source)))


def run_usage_by_bike_type(spark: SparkSession, source: str) -> DataFrame:
    return usage_by_bike_type(enriched_from_raw(RawTables(spark, source)))


def run_subscription_rentals_by_city(spark: SparkSession, source: str) -> DataFrame:
    return subscription_rentals_by_city(gold_daily_activity(RawTables(spark, source)))


def run_hourly_demand_by_city(spark: SparkSession, source: str) -> DataFrame:
    return hourly_demand_by_city(enriched_from_raw(RawTables(spark, source)))


def run_user_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    return user_activity_summary(RawTables(spark, source))


def run_station_departures_vs_capacity(spark: SparkSession, source: str) -> DataFrame:
    return station_departures_vs_capacity(RawTables(spark, source))


def run_bike_fleet_status_summary(spark: SparkSession, source: str) -> DataFrame:
    return bike_fleet_status_summary(RawTables(spark, source))


def run_rental_device_attribution(spark: SparkSession, source: str) -> DataFrame:
    return rental_device_attribution(RawTables(spark, source))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

YEAR_OVER_YEAR_MONTHLY_RENTALS_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_ARCHIVE_CTE) + """
, monthly AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, COUNT(*) AS rentals
  FROM (SELECT start_time FROM silver_rentals UNION ALL SELECT start_time FROM silver_archive) GROUP BY 1)
SELECT m.month, m.rentals, COALESCE(p.rentals, 0) AS previous_year_rentals,
       CASE WHEN COALESCE(p.rentals, 0) <> 0 THEN CAST(m.rentals - p.rentals AS DOUBLE) / p.rentals * 100 END AS change_pct
FROM monthly m LEFT JOIN monthly p ON p.month = m.month - INTERVAL 1 YEAR"""

TOP_BIKES_BY_USAGE_SQL = with_ctes(SILVER_RENTALS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY rentals DESC, bike_id) AS INTEGER) AS rank, bike_id, rentals, total_minutes
FROM (SELECT bike_id, COUNT(*) AS rentals, CAST(SUM(duration_micros) AS DOUBLE) / 60000000 AS total_minutes
      FROM silver_rentals WHERE bike_id IS NOT NULL GROUP BY bike_id)
ORDER BY rentals DESC, bike_id LIMIT 10"""

MAINTENANCE_COST_BY_BIKE_TYPE_SQL = with_ctes(SILVER_MAINTENANCE_CTE, SILVER_BIKES_CTE) + """
SELECT b.bike_type, COUNT(*) AS tickets, COUNT(DISTINCT m.bike_id) AS distinct_bikes,
       CAST(SUM(m.cost_eur) AS DECIMAL(22,2)) AS total_cost_eur, CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT m.bike_id) AS tickets_per_bike
FROM silver_maintenance m JOIN silver_bikes b ON m.bike_id = b.bike_id GROUP BY b.bike_type"""

DAILY_WEATHER_VS_RENTALS_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_STATIONS_CTE, SILVER_WEATHER_CTE) + """
, r AS (SELECT CAST(r.start_time AS DATE) AS day, s.city_id, COUNT(*) AS rentals
        FROM silver_rentals r JOIN silver_stations s ON r.station_start_id = s.station_id GROUP BY ALL),
  w AS (SELECT CAST(date_time AS DATE) AS day, city_id, AVG(temperature_celsius) AS mean_temperature_celsius,
               SUM(precipitation_mm) AS total_precipitation_mm FROM silver_weather GROUP BY ALL)
SELECT r.day, r.city_id, r.rentals, w.mean_temperature_celsius, w.total_precipitation_mm
FROM r LEFT JOIN w ON r.day = w.day AND r.city_id = w.city_id"""

CAMPAIGN_PERIOD_RENTALS_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_CAMPAIGNS_CTE) + """
SELECT c.campaign_id, c.campaign_name, c.start_date, c.end_date, c.budget_eur,
       CASE WHEN c.end_date IS NULL OR c.end_date < c.start_date THEN 0 ELSE
         (SELECT COUNT(*) FROM silver_rentals r WHERE CAST(r.start_time AS DATE) BETWEEN c.start_date AND c.end_date) END AS rentals,
       CASE WHEN c.end_date IS NULL OR c.end_date < c.start_date THEN NULL ELSE
         CAST((SELECT COUNT(*) FROM silver_rentals r WHERE CAST(r.start_time AS DATE) BETWEEN c.start_date AND c.end_date) AS DOUBLE)
         / (c.end_date - c.start_date + 1) END AS rentals_per_day
FROM silver_campaigns c"""

RENTALS_BY_AGE_BAND_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_USERS_CTE) + """
, j AS (
  SELECT r.user_id, r.duration_micros, u.sub_id,
         CASE WHEN u.birthdate IS NULL THEN NULL ELSE
           year(r.start_time) - year(u.birthdate)
           - CASE WHEN month(r.start_time) < month(u.birthdate)
                    OR (month(r.start_time) = month(u.birthdate) AND day(r.start_time) < day(u.birthdate)) THEN 1 ELSE 0 END
         END AS age
  FROM silver_rentals r JOIN silver_users u ON r.user_id = u.user_id)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24'
            WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
       sub_id, COUNT(*) AS rentals, COUNT(DISTINCT user_id) AS riders,
       CAST(SUM(duration_micros) AS DOUBLE) / (COUNT(*) * 60000000.0) AS average_duration_minutes
FROM j GROUP BY ALL"""

DEVICE_USAGE_SHARE_SQL = with_ctes(SILVER_SESSIONS_CTE) + """
SELECT device_type, COUNT(*) AS sessions,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM silver_sessions) * 100 AS share_pct,
       CAST(SUM(duration_seconds) AS BIGINT) AS total_duration_seconds
FROM silver_sessions GROUP BY device_type"""

STATION_FLOW_MATRIX_SQL = with_ctes(SILVER_RENTALS_CTE) + """
SELECT station_start_id, station_end_id, COUNT(*) AS trips,
       CAST(SUM(duration_micros) AS DOUBLE) / (COUNT(*) * 60000000.0) AS average_duration_minutes
FROM silver_rentals WHERE station_start_id IS NOT NULL AND station_end_id IS NOT NULL GROUP BY ALL"""

TOP_STATIONS_PER_CITY_SQL = gold_sql("""
SELECT city_name, CAST(rank AS INTEGER) AS rank, station_name, total_rentals FROM (
  SELECT city_name, station_name, total_rentals,
         row_number() OVER (PARTITION BY city_name ORDER BY total_rentals DESC, station_name ASC NULLS LAST) AS rank
  FROM (SELECT city_name, station_name, CAST(SUM(total_rentals) AS BIGINT) AS total_rentals FROM gold GROUP BY ALL))
WHERE rank <= 5""")

USAGE_BY_BIKE_TYPE_SQL = with_ctes(*ENRICHED_CTES) + """
SELECT bike_type, COUNT(id) AS rentals,
       CAST(SUM(duration_micros) AS DOUBLE) / (COUNT(*) * 60000000.0) AS average_duration_minutes,
       COUNT(DISTINCT user_id) AS unique_users
FROM enriched GROUP BY bike_type"""

SUBSCRIPTION_RENTALS_BY_CITY_SQL = gold_sql("""
SELECT city_name, subscription_type, total_rentals,
       CASE WHEN SUM(total_rentals) OVER (PARTITION BY city_name) <> 0 THEN
         CAST(total_rentals AS DOUBLE) / SUM(total_rentals) OVER (PARTITION BY city_name) * 100 END AS share_pct
FROM (SELECT city_name, subscription_type, CAST(SUM(total_rentals) AS BIGINT) AS total_rentals FROM gold GROUP BY ALL)""")

HOURLY_DEMAND_BY_CITY_SQL = with_ctes(*ENRICHED_CTES) + """
SELECT city_name, CAST(hour(start_time) AS INTEGER) AS hour, COUNT(id) AS rentals,
       COUNT(DISTINCT CAST(start_time AS DATE)) AS active_days,
       CAST(COUNT(id) AS DOUBLE) / COUNT(DISTINCT CAST(start_time AS DATE)) AS rentals_per_active_day
FROM enriched GROUP BY ALL"""

USER_ACTIVITY_SUMMARY_SQL = with_ctes(SILVER_RENTALS_CTE) + """
SELECT user_id, COUNT(*) AS rentals, CAST(SUM(duration_micros) AS DOUBLE) / 60000000 AS total_minutes,
       MIN(start_time) AS first_start, MAX(start_time) AS last_start, COUNT(DISTINCT bike_id) AS distinct_bikes
FROM silver_rentals WHERE user_id IS NOT NULL GROUP BY user_id"""

STATION_DEPARTURES_VS_CAPACITY_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_STATIONS_CTE) + """
SELECT s.station_id, s.station_name, s.city_id, s.capacity, COALESCE(d.departures, 0) AS departures,
       CASE WHEN s.capacity <> 0 THEN CAST(COALESCE(d.departures, 0) AS DOUBLE) / s.capacity END AS departures_per_dock
FROM silver_stations s
LEFT JOIN (SELECT station_start_id, COUNT(*) AS departures FROM silver_rentals GROUP BY 1) d
  ON d.station_start_id = s.station_id"""

BIKE_FLEET_STATUS_SUMMARY_SQL = with_ctes(SILVER_BIKES_CTE) + """
SELECT bike_type, status, COUNT(*) AS bike_rows, COUNT(DISTINCT bike_id) AS distinct_bikes
FROM silver_bikes GROUP BY ALL"""

RENTAL_DEVICE_ATTRIBUTION_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_SESSIONS_CTE) + """
, r AS (SELECT row_number() OVER () AS rid, id, user_id, start_time FROM silver_rentals WHERE user_id IS NOT NULL),
  m AS (
  SELECT r.rid, s.session_id, s.device_type,
         row_number() OVER (PARTITION BY r.rid ORDER BY s.start_time DESC, s.session_id ASC NULLS LAST, s.device_type ASC) AS k
  FROM r JOIN silver_sessions s ON s.user_id = r.user_id AND s.start_time <= r.start_time)
SELECT r.id, r.user_id, r.start_time, m.session_id, m.device_type
FROM r LEFT JOIN m ON m.rid = r.rid AND m.k = 1"""
