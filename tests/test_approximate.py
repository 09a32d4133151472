"""Approximate answers checked against exact brute-force answers over the sf0.01 tables."""

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pedalwise.plans import silver
from pedalwise.plans.approximate import (
    approx_duration_quantiles_by_city, approx_top_start_stations, approx_unique_users_by_city_day,
)
from pedalwise.plans.gold import enriched_from_raw
from pedalwise.sources.tables import RawTables


def raw(spark):
    return RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_distinct_riders_within_five_percent(spark):
    enriched = enriched_from_raw(raw(spark))
    exact = defaultdict(set)
    rows = Counter()
    for r in enriched.select("start_time", "city_name", "user_id").collect():
        key = (r.start_time.date(), r.city_name)
        exact[key].add(r.user_id)
        rows[key] += 1
    got = {(r.rental_date, r.city_name): r for r in approx_unique_users_by_city_day(enriched).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        r = got[key]
        assert r.rentals == rows[key]
        assert 1 <= r.approx_unique_users <= r.rentals
        assert abs(r.approx_unique_users - len(users)) <= 0.05 * len(users)


def test_quantiles_within_rank_tolerance(spark):
    enriched = enriched_from_raw(raw(spark))
    values = defaultdict(list)
    for r in enriched.select("city_name", "duration_minutes").collect():
        values[r.city_name].append(r.duration_minutes)
    for r in approx_duration_quantiles_by_city(enriched).collect():
        vals = sorted(values[r.city_name])
        n = len(vals)
        assert r.rentals == n
        for q, est in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_top_start_stations_guarantees(spark):
    rentals = silver.silver_rentals(raw(spark).bike_rentals)
    exact = Counter(r.station_start_id for r in rentals.select("station_start_id").collect()
                    if r.station_start_id is not None)
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = approx_top_start_stations(rentals).collect()
    assert len(got) == 10
    returned = {r.station_start_id for r in got}
    for r in got:
        assert abs(r.approx_departures - exact[r.station_start_id]) <= 0.001 * n
        assert exact[r.station_start_id] >= tenth - 0.002 * n
    assert all(s in returned for s, c in exact.items() if c > tenth + 0.002 * n)
    assert got[0].station_start_id == exact.most_common(1)[0][0]


def test_top_start_stations_with_more_stations_than_a_sketch_tracks(spark):
    # One station has a third of all departures; 40,000 others follow, and some rows have none.
    stations = spark.range(120_000).select(
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 1000 != 1, 2 + F.col("id") % 40_000).alias("station_start_id"))
    exact = Counter(r.station_start_id for r in stations.collect() if r.station_start_id is not None)
    n = sum(exact.values())
    got = approx_top_start_stations(stations.repartition(7)).collect()
    assert got[0].station_start_id == 1
    assert all(abs(r.approx_departures - exact[r.station_start_id]) <= 0.001 * n for r in got)
    assert approx_top_start_stations(stations.where("station_start_id IS NULL")).count() == 0


def test_flow_rank_on_the_trip_network(spark):
    import numpy as np

    from pedalwise.plans.network import station_flow_rank

    rentals = silver.silver_rentals(raw(spark).bike_rentals)
    got = {r.station_id: r.flow_rank for r in station_flow_rank(spark, rentals).collect()}
    pairs = Counter((r.station_start_id, r.station_end_id) for r in
                    rentals.select("station_start_id", "station_end_id").collect()
                    if r.station_start_id is not None and r.station_end_id is not None)
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in pairs.items():
        w[idx[a], idx[b]] += c
    p = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(n, 1.0 / n) for i in range(n)])
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert max(abs(got[v] - exact[idx[v]]) / exact[idx[v]] for v in nodes) < 1e-4


def test_weather_model_on_held_out_days(spark):
    from pedalwise.plans.modeling import evaluate_demand, evaluate_weather_demand_model, weather_demand_model

    scores = evaluate_weather_demand_model(raw(spark))
    assert scores["with_weather"] < scores["mean"]
    out = weather_demand_model(raw(spark))
    assert out.where("predicted_rentals IS NULL OR predicted_rentals < 0").count() == 0

    # City-days made up for this test, with demand that follows the weather in every city.
    days = spark.range(6000).selectExpr(
        "date_add(DATE'2024-01-01', CAST(id DIV 20 AS INT)) AS day", "id % 20 AS city_id", "10 + 15 * rand(1) AS mean_temperature_celsius",
        "20 * rand(2) AS total_precipitation_mm", "CAST(id DIV 20 % 7 < 2 AS DOUBLE) AS weekend")
    days = days.selectExpr("*", "round((5 + 10 * city_id) * (0.5 + 0.04 * mean_temperature_celsius - 0.02 * total_precipitation_mm)) AS rentals")
    made_up = evaluate_demand(days)
    assert made_up["with_weather"] < 0.2 * made_up["without_weather"] < 0.2 * made_up["mean"]


def test_missing_readings_are_not_zero(spark):
    from pedalwise.plans.modeling import daily_city_weather

    rows = [(1, 20.0, 1.0), (1, None, 1.0), (1, 20.0, None), (1, -999.0, 1.0), (2, None, None)]
    table = spark.createDataFrame(rows, "city_id long, temperature_celsius double, precipitation_mm double").selectExpr(
        "TIMESTAMP_NTZ'2024-05-01 10:00:00' AS forecast_time", "*")
    assert [tuple(r)[1:] for r in daily_city_weather(table).collect()] == [(1, 20.0, 1.0)]


def test_rider_segments_cover_every_rider_once(spark):
    from pedalwise.plans.modeling import rider_segments

    users = silver.silver_users(raw(spark).user_accounts).select("user_id").distinct().count()
    seg = rider_segments(raw(spark), k=4)
    rows = seg.collect()
    assert len(rows) == users == len({r.user_id for r in rows})
    assert {r.segment for r in rows} <= set(range(4))
    again = {r.user_id: r.segment for r in rider_segments(raw(spark), k=4).collect()}
    assert again == {r.user_id: r.segment for r in rows}
