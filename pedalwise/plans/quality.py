"""Data quality: an anomaly profile of the raw tables and per-rule rejection counts.

Both reuse the Silver rules (``silver.*_rule``), so a reported reason can never disagree with
what the Silver table actually dropped. Each table is profiled with one aggregate pass (all
checks as conditional counts) plus, for duplicate checks, one grouping by the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.parsing import COORDINATE_PATTERN, ISO_DATE_PATTERN, to_day
from pedalwise.functions.text import standardize_category
from pedalwise.plans import silver
from pedalwise.session import warehouse_root
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.tables import RawTables


def _single_pass_checks(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per check: table_name, check_name, bad_rows, total_rows (single pass)."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()]
    one = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    return (one.unpivot(["total_rows"], list(checks), "check_name", "bad_rows")
            .select(F.lit(table).alias("table_name"), "check_name", "bad_rows", "total_rows"))


def _repeated(table: str, check: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key appears on several rows (each such row counts)."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.agg(F.sum("_n").alias("total_rows"),
                        F.sum(F.when(complete & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("bad_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                    F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows")))


def _trip_checks(table: str, trips: DataFrame) -> DataFrame:
    """null_id, repeated_id and dropped_trip of a trip table in one scan.

    Rows are grouped once by rental id (with their dropped-row count); every check is then a
    sum over those groups, so the table is read once and shuffled once, as narrow pairs.
    """
    per_id = (trips.groupBy("rental_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("reason").isNotNull()).alias("_dropped")))
    has_id = F.col("rental_id").isNotNull()
    one = per_id.agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.when(~has_id, F.col("_n")).otherwise(0)).alias("null_id"),
        F.sum(F.when(has_id & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("repeated_id"),
        F.sum("_dropped").alias("dropped_trip"))
    return (one.unpivot(["total_rows"], ["null_id", "repeated_id", "dropped_trip"], "check_name", "bad_rows")
            .select(F.lit(table).alias("table_name"), "check_name",
                    F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
                    F.coalesce("total_rows", F.lit(0)).alias("total_rows")))


def _bad_coordinate(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).rlike(COORDINATE_PATTERN)


def raw_anomaly_profile(raw: RawTables) -> DataFrame:
    """Rows failing each known anomaly check, with the table's row count."""
    stations = raw.bike_stations
    city_ids = raw.cities.select(F.col("city_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    stations_known = stations.join(city_ids, stations["city_id"] == city_ids["_cid"], "left")
    parts = [
        _single_pass_checks("bike_stations", stations_known, {
            "null_name": F.col("station_name").isNull(),
            "bad_coordinate": _bad_coordinate("latitude") | _bad_coordinate("longitude"),
            "unknown_city": F.col("_cid").isNull(),
        }),
        _repeated("bike_stations", "duplicate_name_city", stations, ["station_name", "city_id"]),
        _single_pass_checks("bikes", raw.bikes, {
            "null_id": F.col("bike_id").isNull(),
            "variant_type": F.col("bike_type").isNotNull()
                            & (F.col("bike_type") != standardize_category("bike_type")),
        }),
        _single_pass_checks("user_accounts", raw.user_accounts, {
            "null_id": F.col("user_id").isNull(),
            "bad_birthdate": F.col("birthdate").isNull() | ~F.col("birthdate").rlike(ISO_DATE_PATTERN),
        }),
    ]
    for table in ("bike_rentals", "rentals_archive_2022"):
        parts.append(_trip_checks(table, silver.trip_rule(raw.read(table))))
    parts += [
        _single_pass_checks("cities", raw.cities, {"null_region": F.col("region").isNull()}),
        _single_pass_checks("subscriptions", raw.subscriptions, {"null_type": F.col("subscription_type").isNull()}),
        _single_pass_checks("weather_forecast_hourly", raw.weather_forecast_hourly,
                {"null_precipitation": F.col("precipitation_mm").isNull()}),
        _single_pass_checks("bike_maintenance_logs", raw.bike_maintenance_logs,
                {"bad_report_date": F.col("report_date").isNotNull() & to_day("report_date").isNull()}),
        _single_pass_checks("user_session_logs", raw.user_session_logs, {"null_device": F.col("device_type").isNull()}),
        _single_pass_checks("marketing_campaigns", raw.marketing_campaigns, {"null_budget": F.col("budget_eur").isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "check_name", F.col("bad_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


# Rejection reasons of each Silver rule, in the order they are tested.
REJECTION_REASONS: dict[str, tuple[str, ...]] = {
    "bike_stations": ("null_name", "bad_latitude", "bad_longitude", "unknown_city", "duplicate"),
    "bikes": ("null_id",),
    "user_accounts": ("null_id", "birth_year"),
    "bike_rentals": ("missing_time", "not_after_start", "too_short"),
    "rentals_archive_2022": ("missing_time", "not_after_start", "too_short"),
    "cities": ("null_id",),
    "weather_forecast_hourly": ("null_time",),
    "bike_maintenance_logs": ("null_bike",),
    "marketing_campaigns": ("null_start",),
    "subscriptions": ("null_id",),
    "user_session_logs": ("null_login",),
}


def rejected_rows(raw: RawTables) -> DataFrame:
    """Every raw row a Silver rule rejects: table_name, reason and the raw row as JSON text."""
    ruled = {
        "bike_stations": silver.station_rule(raw.bike_stations, raw.cities),
        "bikes": silver.bike_rule(raw.bikes),
        "user_accounts": silver.user_rule(raw.user_accounts),
        "bike_rentals": silver.trip_rule(raw.bike_rentals),
        "rentals_archive_2022": silver.trip_rule(raw.rentals_archive_2022),
        "cities": silver.city_rule(raw.cities),
        "weather_forecast_hourly": silver.weather_rule(raw.weather_forecast_hourly),
        "bike_maintenance_logs": silver.maintenance_rule(raw.bike_maintenance_logs),
        "marketing_campaigns": silver.campaign_rule(raw.marketing_campaigns),
        "subscriptions": silver.subscription_rule(raw.subscriptions),
        "user_session_logs": silver.session_rule(raw.user_session_logs),
    }
    parts = []
    for table, df in ruled.items():
        raw_cols = raw.read(table).columns
        parts.append(df.where(F.col("reason").isNotNull())
                     .select(F.lit(table).alias("table_name"), "reason",
                             F.to_json(F.struct(*raw_cols)).alias("raw_row")))
    return reduce(DataFrame.unionByName, parts)


def rejection_counts(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Rejected rows per (table, reason), zero counts included."""
    listed = spark.createDataFrame(
        [(t, r) for t, reasons in REJECTION_REASONS.items() for r in reasons],
        "table_name STRING, reason STRING")
    counts = quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return (listed.join(counts, ["table_name", "reason"], "left")
            .select("table_name", "reason", F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")))


def quarantine_area(spark: SparkSession) -> OutputArea:
    return OutputArea(spark, f"{warehouse_root(spark)}/pedalwise/quarantine")


def write_quarantine_and_count(spark: SparkSession, raw: RawTables, area: OutputArea) -> DataFrame:
    """Store rejected raw rows (partitioned by table) and count them from what was stored."""
    run = area.start_run()
    path = run.write("rejected_rows", rejected_rows(raw), partition_by=["table_name"])
    run.commit()
    return rejection_counts(spark, spark.read.parquet(path))


# --- runners -----------------------------------------------------------------------------------

def run_raw_anomaly_profile(spark: SparkSession, source: str) -> DataFrame:
    return raw_anomaly_profile(RawTables(spark, source))


def run_silver_rejection_counts(spark: SparkSession, source: str) -> DataFrame:
    """Store every rejected raw row in quarantine and count them per table and reason."""
    return write_quarantine_and_count(spark, RawTables(spark, source), quarantine_area(spark))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

def _profile_sql() -> str:
    coord = "(latitude IS NULL OR NOT regexp_full_match(latitude, '[0-9.-]+') OR longitude IS NULL OR NOT regexp_full_match(longitude, '[0-9.-]+'))"
    iso_ts = silver.ISO_TS_RE
    trip_kept = (f"(regexp_full_match(start_t, '{iso_ts}') AND regexp_full_match(end_t, '{iso_ts}') "
                 "AND epoch_us(try_cast(end_t AS TIMESTAMP)) - epoch_us(try_cast(start_t AS TIMESTAMP)) >= 120000000)")
    bike_std = ("CASE WHEN lower(bike_type) LIKE '%e-bike%' OR lower(bike_type) LIKE '%electrique%' THEN 'Electrique' "
                f"ELSE {silver._title_case_sql('bike_type')} END")
    q = []
    def row(table, check, bad, src):
        q.append(f"SELECT '{table}' AS table_name, '{check}' AS check_name, CAST(COUNT(*) FILTER (WHERE {bad}) AS BIGINT) AS bad_rows, "
                 f"CAST(COUNT(*) AS BIGINT) AS total_rows FROM {src}")
    def rep(table, check, keys, src):
        cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        q.append(f"SELECT '{table}', '{check}', CAST(COALESCE(SUM(CASE WHEN {cond} AND n > 1 THEN n ELSE 0 END), 0) AS BIGINT), "
                 f"CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT {', '.join(keys)}, COUNT(*) AS n FROM {src} GROUP BY ALL)")
    row("bike_stations", "null_name", "station_name IS NULL", "bike_stations")
    row("bike_stations", "bad_coordinate", coord, "bike_stations")
    row("bike_stations", "unknown_city", "city_id IS NULL OR city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)", "bike_stations")
    rep("bike_stations", "duplicate_name_city", ["station_name", "city_id"], "bike_stations")
    row("bikes", "null_id", "bike_id IS NULL", "bikes")
    row("bikes", "variant_type", f"bike_type IS NOT NULL AND bike_type <> {bike_std}", "bikes")
    row("user_accounts", "null_id", "user_id IS NULL", "user_accounts")
    row("user_accounts", "bad_birthdate", "birthdate IS NULL OR NOT regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')", "user_accounts")
    for t in ("bike_rentals", "rentals_archive_2022"):
        row(t, "null_id", "rental_id IS NULL", t)
        rep(t, "repeated_id", ["rental_id"], t)
        row(t, "dropped_trip", f"NOT COALESCE({trip_kept}, false)", t)
    row("cities", "null_region", "region IS NULL", "cities")
    row("subscriptions", "null_type", "subscription_type IS NULL", "subscriptions")
    row("weather_forecast_hourly", "null_precipitation", "precipitation_mm IS NULL", "weather_forecast_hourly")
    row("bike_maintenance_logs", "bad_report_date",
        f"report_date IS NOT NULL AND NOT COALESCE(regexp_full_match(report_date, '{iso_ts}') AND try_cast(report_date AS TIMESTAMP) IS NOT NULL, false)",
        "bike_maintenance_logs")
    row("user_session_logs", "null_device", "device_type IS NULL", "user_session_logs")
    row("marketing_campaigns", "null_budget", "budget_eur IS NULL", "marketing_campaigns")
    return "\nUNION ALL\n".join(q)


RAW_ANOMALY_PROFILE_SQL = _profile_sql()
