"""Silver layer: one cleaning rule per raw table.

Each ``silver_*`` function is a pure ``DataFrame -> DataFrame`` transform built from one filter
and one projection, so Catalyst pushes the NULL checks into the Parquet scan and prunes unused
columns. Each ``*_rule`` function returns the first failing reason per raw row (NULL when the
row is kept); the profiling and quarantine jobs reuse them, so a reason can never disagree with
the Silver table it explains.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.functions.parsing import COORDINATE_PATTERN, iso_timestamp, parse_coordinate, parse_mixed_date, to_day
from pedalwise.functions.temporal import MICROS_PER_MINUTE, add_seconds, duration_micros, duration_minutes
from pedalwise.functions.text import standardize_category
from pedalwise.operators.aggregation import distinct_on
from pedalwise.operators.cleaning import (
    birth_year_condition, fill_defaults, filter_min_duration, filter_pattern, project_rename, require_not_null,
)
from pedalwise.operators.joins import drop_orphans
from pedalwise.sources.tables import RawTables

MIN_TRIP_MINUTES = 2
_OBSERVATIONS = itertools.count()
BIRTH_YEAR_AFTER = 1920
UNKNOWN_REGION = "Region Inconnue"
DEFAULT_PLAN = "Standard"
UNKNOWN = "unknown"

# Silver table names as stored, keyed by the raw table each one cleans.
SILVER_NAMES = {
    "bike_stations": "bikes_station",
    "bikes": "bikes",
    "user_accounts": "user_accounts",
    "bike_rentals": "bikes_rentals",
    "rentals_archive_2022": "rental_archives_2022",
    "cities": "cities",
    "weather_forecast_hourly": "weather_forecast_hourly",
    "bike_maintenance_logs": "bike_maintenance_logs",
    "marketing_campaigns": "marketing_campaigns",
    "subscriptions": "subscriptions",
    "user_session_logs": "user_session_logs",
}


def _same(*names: str) -> list[tuple[str, str]]:
    """Columns that keep their names in a renaming projection."""
    return [(name, name) for name in names]


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first condition that holds, else NULL."""
    expr = None
    for cond, label in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# --- stations ------------------------------------------------------------------------------

def _typed_stations(raw: DataFrame) -> DataFrame:
    return raw.withColumns({
        "_lat": parse_coordinate("latitude"),
        "_lon": parse_coordinate("longitude"),
    })


def _station_survivor_order() -> list[Column]:
    # Lowest id first (NULL last), then smallest coordinates, then the largest capacity after
    # its NULL-to-0 default.
    return [F.asc_nulls_last("station_id"), F.asc_nulls_last("_lat"), F.asc_nulls_last("_lon"),
            F.coalesce(F.col("capacity"), F.lit(0)).desc()]


def station_rule(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw stations with ``reason``: null_name, bad_latitude, bad_longitude, unknown_city,
    duplicate (not the surviving row of its name and city), or NULL when kept."""
    city_ids = (cities.select(F.col("city_id").alias("_known_city"))
                .where(F.col("_known_city").isNotNull()).distinct()
                .withColumn("_city_known", F.lit(True)))
    typed = (_typed_stations(raw)
             .join(city_ids, F.col("city_id") == F.col("_known_city"), "left")
             .drop("_known_city"))
    pre = _first_reason(
        (F.col("station_name").isNull(), "null_name"),
        (F.col("_lat").isNull(), "bad_latitude"),
        (F.col("_lon").isNull(), "bad_longitude"),
        (F.col("_city_known").isNull(), "unknown_city"),
    )
    w = Window.partitionBy("station_name", "city_id", F.col("_pre").isNull()).orderBy(
        *_station_survivor_order())
    ranked = typed.withColumn("_pre", pre).withColumn("_rank", F.row_number().over(w))
    reason = F.coalesce(F.col("_pre"),
                        F.when(F.col("_rank") > 1, F.lit("duplicate")))
    return (ranked.withColumn("reason", reason)
                  .drop("_pre", "_rank", "_city_known"))


def silver_stations(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Stations with a name, numeric coordinates and a known city; one row per (name, city).

    Coordinates become DECIMAL(18,8), a NULL capacity 0. The surviving row of a name and city
    has the lowest station_id, then the smallest coordinates, then the largest capacity. The
    city check is a semi join on raw city ids, which never duplicates a station.
    """
    named = require_not_null(raw, ["station_name"])
    placed = filter_pattern(filter_pattern(named, "latitude", COORDINATE_PATTERN), "longitude", COORDINATE_PATTERN)
    kept = drop_orphans(require_not_null(_typed_stations(placed), ["_lat", "_lon"]), cities, "city_id")
    one = distinct_on(kept, ["station_name", "city_id"], _station_survivor_order())
    return one.select("station_id", "station_name", F.col("_lat").alias("latitude"),
                      F.col("_lon").alias("longitude"),
                      F.coalesce("capacity", F.lit(0)).alias("capacity"), "city_id")


# --- bikes ---------------------------------------------------------------------------------

def bike_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("bike_id").isNull(), "null_id")))


def silver_bikes(raw: DataFrame) -> DataFrame:
    """Bikes with an id; bike types standardised, a missing status set to 'unknown'."""
    return (fill_defaults(require_not_null(raw, ["bike_id"]), {"status": UNKNOWN})
            .select("bike_id", standardize_category("bike_type").alias("bike_type"), "model_name", "status",
                    "commissioning_date"))


# --- users ---------------------------------------------------------------------------------

def user_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason(
        (F.col("user_id").isNull(), "null_id"),
        (~birth_year_condition("birthdate", BIRTH_YEAR_AFTER), "birth_year"),
    ))


def silver_users(raw: DataFrame) -> DataFrame:
    """Users with an id and a plausible birth year; text dates parsed (ISO or DD/MM/YYYY)."""
    return (raw.where(F.col("user_id").isNotNull()
                      & birth_year_condition("birthdate", BIRTH_YEAR_AFTER))
               .select("user_id", "first_name", "last_name", "email",
                       parse_mixed_date("birthdate").alias("birthdate"),
                       parse_mixed_date("registration_date").alias("registration_date"),
                       F.col("subscription_id").alias("sub_id")))


# --- rentals -------------------------------------------------------------------------------

def _typed_trips(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"_start": iso_timestamp("start_t"), "_end": iso_timestamp("end_t")})


def trip_rule(raw: DataFrame) -> DataFrame:
    """Raw trips with ``reason``: missing_time, not_after_start, too_short, or NULL when kept."""
    typed = _typed_trips(raw)
    micros = duration_micros("_start", "_end")
    return typed.withColumn("reason", _first_reason(
        (F.col("_start").isNull() | F.col("_end").isNull(), "missing_time"),
        (micros <= 0, "not_after_start"),
        (micros < F.lit(MIN_TRIP_MINUTES * MICROS_PER_MINUTE), "too_short"),
    )).drop("_start", "_end")


def _kept_trips(raw: DataFrame) -> DataFrame:
    """Raw trips with parsed ``_start`` and ``_end``, filtered by the trip rule.

    An observation point (recording how many raw trips were read, under a name starting with
    ``raw_trips_read``) sits between the parsing projection and the filter. The optimizer does not
    push filters through it, so each timestamp is parsed once per row instead of once in the
    filter and again in the projection.
    """
    observed = _typed_trips(raw).observe(f"raw_trips_read_{next(_OBSERVATIONS)}", F.count(F.lit(1)).alias("rows"))
    return filter_min_duration(observed, "_start", "_end", MIN_TRIP_MINUTES)


def silver_rentals(raw: DataFrame) -> DataFrame:
    """Trips with readable ISO start and end times that last at least two minutes.

    Durations are compared in exact microseconds, so 119.2 s is dropped and 120 s kept.
    Nothing is deduplicated and ids need not match other tables.
    """
    return _kept_trips(raw).select(
        F.col("rental_id").alias("id"), "bike_id", "user_id",
        F.col("start_station_id").alias("station_start_id"),
        F.col("end_station_id").alias("station_end_id"),
        F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
        duration_minutes("_start", "_end").alias("duration_minutes"))


def silver_rental_archive(raw: DataFrame) -> DataFrame:
    """The archive under the same trip rules, without station columns and with no year filter."""
    return _kept_trips(raw).select(
        F.col("rental_id").alias("archive_id"), "bike_id", "user_id",
        F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
        duration_minutes("_start", "_end").alias("duration_minutes"))


# --- small reference lists and logs --------------------------------------------------------

def city_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("city_id").isNull(), "null_id")))


def silver_cities(raw: DataFrame) -> DataFrame:
    """Cities with an id; a NULL region becomes 'Region Inconnue' (blank regions stay)."""
    return fill_defaults(require_not_null(raw, ["city_id"]), {"region": UNKNOWN_REGION}).select("city_id", "city_name", "region")


def weather_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("forecast_time").isNull(), "null_time")))


def silver_weather(raw: DataFrame) -> DataFrame:
    """Forecasts with a time; missing measures become 0.0 (sentinels and NaN are kept)."""
    measured = fill_defaults(require_not_null(raw, ["forecast_time"]), {"temperature_celsius": 0.0, "precipitation_mm": 0.0})
    return project_rename(measured, [("forecast_time", "date_time"), *_same("city_id", "temperature_celsius", "precipitation_mm")])


def maintenance_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("bike_id").isNull(), "null_bike")))


def silver_maintenance(raw: DataFrame) -> DataFrame:
    """Tickets with a bike; report date text read as an ISO date (the time part is dropped)."""
    return project_rename(require_not_null(raw, ["bike_id"]), [
        ("log_id", "maintenance_id"), *_same("bike_id", "issue_description"), (to_day("report_date"), "maintenance_date"),
        *_same("cost_eur")])


def campaign_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("start_date").isNull(), "null_start")))


def silver_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns with a start date; a missing budget becomes 0.00."""
    return fill_defaults(require_not_null(raw, ["start_date"]), {"budget_eur": 0}).select(
        "campaign_id", "campaign_name", "start_date", "end_date", "budget_eur")


def subscription_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("subscription_id").isNull(), "null_id")))


def silver_subscriptions(raw: DataFrame) -> DataFrame:
    """Plans with an id; a missing type becomes 'Standard' (case variants stay distinct)."""
    named = fill_defaults(require_not_null(raw, ["subscription_id"]), {"subscription_type": DEFAULT_PLAN})
    return project_rename(named, [("subscription_id", "sub_id"), ("subscription_type", "sub_type"), *_same("price_eur")])


def session_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _first_reason((F.col("login_time").isNull(), "null_login")))


def silver_sessions(raw: DataFrame) -> DataFrame:
    """Sessions with a login time; device defaults to 'unknown'; end = login + duration."""
    return project_rename(fill_defaults(require_not_null(raw, ["login_time"]), {"device_type": UNKNOWN}), [
        *_same("session_id", "user_id", "device_type"), ("login_time", "start_time"),
        (add_seconds("login_time", "duration_seconds"), "end_time"), *_same("duration_seconds")])


def silver_daily_summary(raw: DataFrame) -> DataFrame:
    """Legacy daily summary rows with a date; a missing rental count becomes 0."""
    dated = fill_defaults(require_not_null(raw, ["summary_date"]), {"total_rentals": 0})
    return project_rename(dated, [("summary_date", "date"), *_same("total_rentals", "total_revenue_eur")])


# Columns each large Silver table is sorted by within its files when stored: Parquet keeps
# min/max statistics per row group, so readers filtering on time skip most of the files'
# content. The sort is local to each write task (no shuffle).
STORAGE_SORT = {
    "bikes_rentals": ["start_time"],
    "rental_archives_2022": ["start_time"],
    "weather_forecast_hourly": ["date_time"],
    "user_session_logs": ["start_time"],
    "bike_maintenance_logs": ["maintenance_date"],
}


def for_storage(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver tables laid out for storage (see ``STORAGE_SORT``); rows and columns unchanged."""
    return {name: (df.sortWithinPartitions(*STORAGE_SORT[name]) if name in STORAGE_SORT else df)
            for name, df in tables.items()}


def build_silver(raw: RawTables) -> dict[str, DataFrame]:
    """Every Silver table, keyed by its stored name; each depends on raw tables only."""
    return {
        "bikes_station": silver_stations(raw.bike_stations, raw.cities),
        "bikes": silver_bikes(raw.bikes),
        "user_accounts": silver_users(raw.user_accounts),
        "bikes_rentals": silver_rentals(raw.bike_rentals),
        "rental_archives_2022": silver_rental_archive(raw.rentals_archive_2022),
        "cities": silver_cities(raw.cities),
        "weather_forecast_hourly": silver_weather(raw.weather_forecast_hourly),
        "bike_maintenance_logs": silver_maintenance(raw.bike_maintenance_logs),
        "marketing_campaigns": silver_campaigns(raw.marketing_campaigns),
        "subscriptions": silver_subscriptions(raw.subscriptions),
        "user_session_logs": silver_sessions(raw.user_session_logs),
    }


# --- runners: (spark, folder of raw Parquet tables) -> DataFrame -----------------------------

def run_silver_stations(spark: SparkSession, source: str) -> DataFrame:
    raw = RawTables(spark, source)
    return silver_stations(raw.bike_stations, raw.cities)


def run_silver_bikes(spark: SparkSession, source: str) -> DataFrame:
    return silver_bikes(RawTables(spark, source).bikes)


def run_silver_users(spark: SparkSession, source: str) -> DataFrame:
    return silver_users(RawTables(spark, source).user_accounts)


def run_silver_rentals(spark: SparkSession, source: str) -> DataFrame:
    return silver_rentals(RawTables(spark, source).bike_rentals)


def run_silver_rental_archive(spark: SparkSession, source: str) -> DataFrame:
    return silver_rental_archive(RawTables(spark, source).rentals_archive_2022)


def run_silver_cities(spark: SparkSession, source: str) -> DataFrame:
    return silver_cities(RawTables(spark, source).cities)


def run_silver_weather(spark: SparkSession, source: str) -> DataFrame:
    return silver_weather(RawTables(spark, source).weather_forecast_hourly)


def run_silver_maintenance(spark: SparkSession, source: str) -> DataFrame:
    return silver_maintenance(RawTables(spark, source).bike_maintenance_logs)


def run_silver_campaigns(spark: SparkSession, source: str) -> DataFrame:
    return silver_campaigns(RawTables(spark, source).marketing_campaigns)


def run_silver_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return silver_subscriptions(RawTables(spark, source).subscriptions)


def run_silver_sessions(spark: SparkSession, source: str) -> DataFrame:
    return silver_sessions(RawTables(spark, source).user_session_logs)


def run_silver_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    return silver_daily_summary(RawTables(spark, source).daily_activity_summary_old)


# --- reference SQL (DuckDB) --------------------------------------------------------------------
# Each statement restates what a Silver table holds, over the raw tables registered as views
# under their own names. Tests compare the Spark jobs with them.

ISO_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"


def _iso_ts_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{ISO_TS_RE}') THEN try_cast({c} AS TIMESTAMP) END"


def _title_case_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({c}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring({c}, i - 1, 1), '[\\pL\\pN]') "
            f"THEN upper(substring({c}, i, 1)) ELSE lower(substring({c}, i, 1)) END), '') END")


def _mixed_date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%d/%m/%Y')::DATE END")


SILVER_STATIONS_CTE = r"""
silver_stations AS (
  SELECT station_id, station_name, latitude, longitude, capacity, city_id FROM (
    SELECT station_id, station_name,
           CASE WHEN regexp_full_match(latitude, '[0-9.-]+') THEN try_cast(latitude AS DECIMAL(18,8)) END AS latitude,
           CASE WHEN regexp_full_match(longitude, '[0-9.-]+') THEN try_cast(longitude AS DECIMAL(18,8)) END AS longitude,
           COALESCE(capacity, 0) AS capacity, city_id
    FROM bike_stations
    WHERE station_name IS NOT NULL AND city_id IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
  ) s
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_name, city_id
        ORDER BY station_id ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
                 capacity DESC) = 1
)"""

SILVER_BIKES_CTE = f"""
silver_bikes AS (
  SELECT bike_id,
         CASE WHEN lower(bike_type) LIKE '%e-bike%' OR lower(bike_type) LIKE '%electrique%' THEN 'Electrique'
              ELSE {_title_case_sql('bike_type')} END AS bike_type,
         model_name, COALESCE(status, 'unknown') AS status, commissioning_date
  FROM bikes WHERE bike_id IS NOT NULL
)"""

SILVER_USERS_CTE = f"""
silver_users AS (
  SELECT user_id, first_name, last_name, email,
         {_mixed_date_sql('birthdate')} AS birthdate,
         {_mixed_date_sql('registration_date')} AS registration_date,
         subscription_id AS sub_id
  FROM user_accounts
  WHERE user_id IS NOT NULL AND (
        (regexp_matches(birthdate, '^[0-9]{{4}}') AND CAST(left(birthdate, 4) AS INTEGER) > 1920)
     OR (regexp_full_match(birthdate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND CAST(right(birthdate, 4) AS INTEGER) > 1920))
)"""

SILVER_RENTALS_CTE = f"""
silver_rentals AS (
  SELECT rental_id AS id, bike_id, user_id, start_station_id AS station_start_id,
         end_station_id AS station_end_id, s AS start_time, e AS end_time,
         CAST(epoch_us(e) - epoch_us(s) AS DOUBLE) / 60000000 AS duration_minutes,
         epoch_us(e) - epoch_us(s) AS duration_micros
  FROM (SELECT *, {_iso_ts_sql('start_t')} AS s, {_iso_ts_sql('end_t')} AS e FROM bike_rentals) t
  WHERE s IS NOT NULL AND e IS NOT NULL AND epoch_us(e) - epoch_us(s) >= 120000000
)"""

SILVER_ARCHIVE_CTE = f"""
silver_archive AS (
  SELECT rental_id AS archive_id, bike_id, user_id, s AS start_time, e AS end_time,
         CAST(epoch_us(e) - epoch_us(s) AS DOUBLE) / 60000000 AS duration_minutes
  FROM (SELECT *, {_iso_ts_sql('start_t')} AS s, {_iso_ts_sql('end_t')} AS e FROM rentals_archive_2022) t
  WHERE s IS NOT NULL AND e IS NOT NULL AND epoch_us(e) - epoch_us(s) >= 120000000
)"""

SILVER_CITIES_CTE = """
silver_cities AS (
  SELECT city_id, city_name, COALESCE(region, 'Region Inconnue') AS region FROM cities WHERE city_id IS NOT NULL
)"""

SILVER_SUBSCRIPTIONS_CTE = """
silver_subscriptions AS (
  SELECT subscription_id AS sub_id, COALESCE(subscription_type, 'Standard') AS sub_type, price_eur
  FROM subscriptions WHERE subscription_id IS NOT NULL
)"""

SILVER_SESSIONS_CTE = """
silver_sessions AS (
  SELECT session_id, user_id, COALESCE(device_type, 'unknown') AS device_type, login_time AS start_time,
         login_time + to_seconds(duration_seconds) AS end_time, duration_seconds
  FROM user_session_logs WHERE login_time IS NOT NULL
)"""

SILVER_WEATHER_CTE = """
silver_weather AS (
  SELECT forecast_time AS date_time, city_id, COALESCE(temperature_celsius, 0.0) AS temperature_celsius,
         COALESCE(precipitation_mm, 0.0) AS precipitation_mm
  FROM weather_forecast_hourly WHERE forecast_time IS NOT NULL
)"""

SILVER_MAINTENANCE_CTE = f"""
silver_maintenance AS (
  SELECT log_id AS maintenance_id, bike_id, issue_description,
         CAST({_iso_ts_sql('report_date')} AS DATE) AS maintenance_date, cost_eur
  FROM bike_maintenance_logs WHERE bike_id IS NOT NULL
)"""

SILVER_CAMPAIGNS_CTE = """
silver_campaigns AS (
  SELECT campaign_id, campaign_name, start_date, end_date, COALESCE(budget_eur, 0.00::DECIMAL(12,2)) AS budget_eur
  FROM marketing_campaigns WHERE start_date IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


SILVER_STATIONS_SQL = with_ctes(SILVER_STATIONS_CTE) + "SELECT * FROM silver_stations"
SILVER_BIKES_SQL = with_ctes(SILVER_BIKES_CTE) + "SELECT * FROM silver_bikes"
SILVER_USERS_SQL = with_ctes(SILVER_USERS_CTE) + "SELECT * FROM silver_users"
SILVER_RENTALS_SQL = with_ctes(SILVER_RENTALS_CTE) + (
    "SELECT id, bike_id, user_id, station_start_id, station_end_id, start_time, end_time, "
    "duration_minutes FROM silver_rentals")
SILVER_RENTAL_ARCHIVE_SQL = with_ctes(SILVER_ARCHIVE_CTE) + "SELECT * FROM silver_archive"
SILVER_CITIES_SQL = with_ctes(SILVER_CITIES_CTE) + "SELECT * FROM silver_cities"
SILVER_SUBSCRIPTIONS_SQL = with_ctes(SILVER_SUBSCRIPTIONS_CTE) + "SELECT * FROM silver_subscriptions"
SILVER_SESSIONS_SQL = with_ctes(SILVER_SESSIONS_CTE) + "SELECT * FROM silver_sessions"
SILVER_WEATHER_SQL = with_ctes(SILVER_WEATHER_CTE) + "SELECT * FROM silver_weather"
SILVER_MAINTENANCE_SQL = with_ctes(SILVER_MAINTENANCE_CTE) + "SELECT * FROM silver_maintenance"
SILVER_CAMPAIGNS_SQL = with_ctes(SILVER_CAMPAIGNS_CTE) + "SELECT * FROM silver_campaigns"
SILVER_DAILY_SUMMARY_SQL = """
SELECT summary_date AS date, COALESCE(total_rentals, 0) AS total_rentals, total_revenue_eur
FROM daily_activity_summary_old WHERE summary_date IS NOT NULL"""
