"""Cleaning, Gold, privacy and access jobs on small hand-built tables (odd rows included)."""

import datetime as dt
import os
import warnings

import pytest

from pedalwise.operators.joins import enrich_rentals
from pedalwise.plans import silver
from pedalwise.plans.dashboard import run_marketing_dashboard_refresh
from pedalwise.plans.gold import gold_aggregate, run_gold_preview
from pedalwise.plans.publication import (
    gold_rows_by_role, role_access_audit, run_gold_role_publication, run_gold_rows_by_role,
)
from pedalwise.sources.tables import RAW_SCHEMAS, RawTables


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_station_survivors_and_filters(spark):
    cities = raw(spark, "cities", [(1, "Lyon", None), (2, "Paris", "IDF")])
    stations = raw(spark, "bike_stations", [
        (1, "Gare", "45.1", "4.1", 10, 1),      # survives: lowest id of (Gare, 1)
        (2, "Gare", "45.2", "4.2", 12, 1),      # duplicate
        (3, "Parc", "abc", "4.0", 5, 1),        # bad latitude: station 4 survives instead
        (4, "Parc", "45.4", "4.4", None, 1),    # capacity defaults to 0
        (5, "Quai", "45,76", "4.0", 1, 1),
        (6, "Quai", "1.2.3", "4.0", 1, 2),
        (7, "Rue", "45.0", "4.0", 1, 99),       # unknown city
        (8, None, "45.0", "4.0", 1, 1),
        (9, "Loin", "999", "-", 1, 2),          # '-' passes the pattern but is no number
        (10, "Loin", "999", "4", 1, 2),         # no range check
        (None, "Anon", "45.0", "4.0", 3, 2),
    ])
    got = {r.station_id: r for r in silver.silver_stations(stations, cities).collect()}
    assert sorted(got, key=lambda x: (x is None, x)) == [1, 4, 10, None]
    assert got[4].capacity == 0 and float(got[10].latitude) == 999.0
    reasons = {r.station_id: r.reason for r in silver.station_rule(stations, cities).collect()}
    assert reasons[2] == "duplicate" and reasons[3] == "bad_latitude" and reasons[5] == "bad_latitude"
    assert reasons[7] == "unknown_city" and reasons[8] == "null_name" and reasons[9] == "bad_longitude"
    assert reasons[1] is None and reasons[4] is None


def test_users_rentals_and_small_tables(spark):
    users = raw(spark, "user_accounts", [
        (1, "A", "B", "a@x", "1990-04-03", "03/04/2023", 1),
        (2, "A", "B", "a@x", "03/04/1990", "2023-04-03", 1),
        (3, "A", "B", "a@x", "1920-12-31", None, 1),
        (4, "A", "B", "a@x", "1985/03/12", None, 1),
        (5, "A", "B", "a@x", "31/02/1990", None, 1),
        (None, "A", "B", "a@x", "1990-04-03", None, 1),
        (6, "A", "B", "a@x", "inconnu", None, 1),
    ])
    got = {r.user_id: r for r in silver.silver_users(users).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[1].birthdate == got[2].birthdate == dt.date(1990, 4, 3)
    assert got[4].birthdate is None and got[5].birthdate is None
    assert got[1].registration_date == dt.date(2023, 4, 3)

    trips = raw(spark, "bike_rentals", [
        (1, 1, 1, 1, 2, "2023-01-01 10:00:00", "2023-01-01 10:02:00"),
        (2, 1, 1, 1, 2, "2023-01-01T10:00:00", "2023-01-01 10:02:30"),
        (3, 1, 1, 1, 2, "2023-01-01 10:00:00", "2023-01-01 10:01:59.200000"),
        (4, 1, 1, 1, 2, "2023-01-01 10:00:00", "2023-01-01 10:00:00"),
        (5, 1, 1, 1, 2, "2023-01-01 10:00:00", None),
        (6, 1, 1, 1, 2, "N/A", "2023-01-01 10:05:00"),
        (7, 1, 1, 1, 2, "2023-01-01 10:00:00", "2022-12-31 10:00:00"),
        (8, None, None, None, None, "2023-01-01 10:00:00", "2023-01-03 10:00:00"),
    ])
    kept = {r.id: r.duration_minutes for r in silver.silver_rentals(trips).collect()}
    assert kept == {1: 2.0, 2: 2.5, 8: 2880.0}
    reasons = {r.rental_id: r.reason for r in silver.trip_rule(trips).collect()}
    assert reasons == {1: None, 2: None, 3: "too_short", 4: "not_after_start", 5: "missing_time",
                       6: "missing_time", 7: "not_after_start", 8: None}

    cities = raw(spark, "cities", [(1, "Lyon", None), (2, "Metz", ""), (None, "X", "Y")])
    assert sorted((r.city_id, r.region) for r in silver.silver_cities(cities).collect()) == [
        (1, "Region Inconnue"), (2, "")]
    weather = raw(spark, "weather_forecast_hourly", [(dt.datetime(2023, 1, 1, 1), 1, None, None),
                                                     (None, 1, 3.0, 1.0), (dt.datetime(2023, 1, 1, 2), 99, -999.0, 0.5)])
    assert sorted((r.city_id, r.temperature_celsius, r.precipitation_mm)
                  for r in silver.silver_weather(weather).collect()) == [(1, 0.0, 0.0), (99, -999.0, 0.5)]
    sessions = raw(spark, "user_session_logs", [(1, 1, None, dt.datetime(2023, 1, 1), None),
                                                (2, 1, "web", dt.datetime(2023, 1, 1), -60)])
    got = {r.session_id: r for r in silver.silver_sessions(sessions).collect()}
    assert got[1].device_type == "unknown" and got[1].end_time is None
    assert got[2].end_time == dt.datetime(2022, 12, 31, 23, 59)


def test_gold_exact_mean_and_lost_duplicate_station(spark):
    cities = raw(spark, "cities", [(1, "Lyon", "R")])
    stations = silver.silver_stations(raw(spark, "bike_stations", [(1, "Gare", "45", "4", 1, 1),
                                                                   (2, "Gare", "46", "5", 1, 1)]), cities)
    bikes = silver.silver_bikes(raw(spark, "bikes", [(7, "E-bike", "m", None, None)]))
    users = silver.silver_users(raw(spark, "user_accounts", [(9, "a", "b", "e", "1990-01-01", None, 3)]))
    plans = silver.silver_subscriptions(raw(spark, "subscriptions", [(3, None, None)]))
    rentals = silver.silver_rentals(raw(spark, "bike_rentals", [
        (1, 7, 9, 1, 1, "2023-01-01 10:00:00", "2023-01-01 10:02:00"),
        (2, 7, 9, 1, 1, "2023-01-01 11:00:00", "2023-01-01 11:02:00.600000"),
        (3, 7, 9, 2, 1, "2023-01-01 11:00:00", "2023-01-01 11:10:00"),   # removed duplicate station
    ]))
    gold = gold_aggregate(enrich_rentals(rentals, bikes, stations, silver.silver_cities(cities), users, plans))
    rows = gold.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.city_name, r.station_name, r.bike_type, r.subscription_type) == ("Lyon", "Gare", "Electrique", "Standard")
    assert (r.total_rentals, r.average_duration_minutes, r.unique_users) == (2, 2.01, 1)
    by_role = gold_rows_by_role(gold)
    assert sorted(x.role for x in by_role.collect()) == ["manager_lyon", "marketing_user"]
    audit = {(x.role, x.city_name): x.gold_rows for x in role_access_audit(gold).collect()}
    assert audit == {("marketing_user", "Lyon"): 1, ("manager_lyon", "Lyon"): 1}


def store_rentals(spark, base, files):
    """Made-up rows for the test: one bike, station and plan, and a rental a day by two riders in turn, in each file."""
    rows = {
        "cities": [(1, "Lyon", "R")], "subscriptions": [(3, "Annuel", None)],
        "bikes": [(7, "E-bike", "m", None, None)], "bike_stations": [(1, "Gare", "45", "4", 1, 1)],
        "user_accounts": [(u, "a", "b", "e", "1990-01-01", None, 3) for u in (8, 9)],
        "bike_rentals": [(i, 7, 8 + i % 2, 1, 1, f"2023-06-{i:02d} 08:00:00", f"2023-06-{i:02d} 08:10:00")
                         for i in range(1, 29)],
    }
    for name, values in rows.items():
        table = spark.createDataFrame(values, RAW_SCHEMAS[name]).coalesce(1)
        for _ in range(files if name == "bike_rentals" else 1):
            table.write.mode("append").parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_gold_is_grouped_in_more_tasks_when_the_rentals_grow(spark, scratch_dir):
    from pedalwise.plans.gold import gold_daily_activity

    tasks = []
    for files in (1, 16):
        base = store_rentals(spark, os.path.join(scratch_dir, f"files{files}"), files)
        gold = gold_daily_activity(RawTables(spark, base))
        assert {(r.total_rentals, r.unique_users) for r in gold.collect()} == {(files, 1)}
        tasks.append(gold.rdd.getNumPartitions())
    assert tasks[1] >= 4 * tasks[0]


@pytest.mark.parametrize("run, rows", [
    (run_gold_preview, 10),
    (run_gold_role_publication, 2),
    (run_gold_rows_by_role, 56),
    (run_marketing_dashboard_refresh, 3),
])
def test_jobs_on_gold_group_the_rentals_in_16_tasks_per_split(spark, scratch_dir, run, rows):
    base, group = store_rentals(spark, scratch_dir, 4), f"{run.__name__} {scratch_dir}"
    spark.sparkContext.setJobGroup(group, group)
    assert len(run(spark, base).collect()) == rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) == 16 * 4
