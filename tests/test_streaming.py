"""Streaming jobs on small made-up rental files, stopped and restarted between arrivals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pedalwise.plans.silver import silver_rentals
from pedalwise.sources.tables import RAW_SCHEMAS
from pedalwise.streaming.counts import station_departures
from pedalwise.streaming.ingest import ingest_rentals, silver_rentals_table


def rental_rows(first_id, hour, count):
    start = dt.datetime(2023, 6, 1, hour, 0, 0)
    rows = []
    for i in range(count):
        s = start + dt.timedelta(minutes=i)
        rows.append((first_id + i, 1, 2, (i % 3) or None, 4, s.isoformat(" "),
                     (s + dt.timedelta(minutes=5 + i % 4)).isoformat(" ")))
    rows.append(rows[0])                                   # a repeated raw row
    rows.append((first_id + 99, 1, 2, 1, 4, "N/A", None))  # dropped by the Silver rule
    return rows


def test_ingest_and_counts_survive_restart(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "arrivals")
    table, ckpt = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ckpt")
    partials, ckpt2 = os.path.join(scratch_dir, "partials"), os.path.join(scratch_dir, "ckpt2")
    batches = [rental_rows(100, 9, 6), rental_rows(200, 10, 4), rental_rows(300, 8, 5)]  # the last one is late
    everything = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMAS["bike_rentals"]).coalesce(1).write.mode("append").parquet(folder)
        everything += rows
        ingest_rentals(spark, folder, table, ckpt)
        counts = station_departures(spark, folder, partials, ckpt2)
        if i == 1:
            ingest_rentals(spark, folder, table, ckpt)      # a restart with nothing new
    expected = silver_rentals(spark.createDataFrame(everything, RAW_SCHEMAS["bike_rentals"]))
    got = silver_rentals_table(spark, table)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    exact = {}
    for r in expected.collect():
        key = (r.station_start_id, r.start_time.replace(minute=0, second=0, microsecond=0))
        exact[key] = exact.get(key, 0) + 1
    assert {(r.station_start_id, r.hour_start): r.departures for r in counts.collect()} == exact


def test_gold_merge_counts_replayed_batches_once(spark, scratch_dir):
    from pedalwise.operators.joins import enrich_rentals
    from pedalwise.plans import silver as s
    from pedalwise.plans.gold import gold_aggregate
    from pedalwise.streaming.gold_merge import GoldState

    # Made-up dimension and rental rows for the test.
    def t(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    cities = t("cities", [(1, "Lyon", "R"), (2, None, "R")])
    dims = dict(bikes=s.silver_bikes(t("bikes", [(7, "E-bike", "m", None, None), (8, None, "m", None, None)])),
                stations=s.silver_stations(t("bike_stations", [(1, "Gare", "45", "4", 1, 1), (2, "Quai", "45", "4", 1, 2)]), cities),
                cities=s.silver_cities(cities),
                users=s.silver_users(t("user_accounts", [(9, "a", "b", "e", "1990-01-01", None, 3),
                                                         (10, "a", "b", "e", "1990-01-01", None, 3)])),
                subscriptions=s.silver_subscriptions(t("subscriptions", [(3, None, None)])))
    b1 = rental_rows(100, 9, 6) + [(500, 8, 10, 2, 1, "2023-05-31 23:00:00", "2023-05-31 23:30:00")]
    b2 = rental_rows(200, 7, 5) + [(501, 8, 9, 2, 1, "2023-05-31 22:00:00", "2023-05-31 22:45:00")]  # late, earlier month
    frames = [enrich_rentals(s.silver_rentals(t("bike_rentals", rows)), **dims) for rows in (b1, b2)]
    state = GoldState(spark, os.path.join(scratch_dir, "gold_state"))
    assert state.gold().count() == 0
    state.merge(frames[0], 0)
    state.record(frames[1], 1)         # batch 1 stops after storing what it adds, before Gold is written
    assert sorted(map(tuple, state.gold().collect())) == sorted(map(tuple, gold_aggregate(frames[0]).collect()))
    state.merge(frames[1], 1)          # the replay after the restart
    state.merge(frames[1], 1)          # batches that come again change nothing
    state.merge(frames[0], 0)
    everything = enrich_rentals(s.silver_rentals(t("bike_rentals", b1 + b2)), **dims)
    assert sorted(map(tuple, state.gold().collect())) == sorted(map(tuple, gold_aggregate(everything).collect()))


def test_compacted_counts_equal_uncompacted(spark, scratch_dir):
    from pedalwise.streaming.counts import compact_counts, current_counts

    folder = os.path.join(scratch_dir, "arrivals")
    partials, ckpt = os.path.join(scratch_dir, "partials"), os.path.join(scratch_dir, "ckpt")
    keys = ["station_start_id", "hour_start"]
    for i, rows in enumerate([rental_rows(100, 9, 6), rental_rows(200, 9, 4), rental_rows(300, 8, 5)]):
        spark.createDataFrame(rows, RAW_SCHEMAS["bike_rentals"]).coalesce(1).write.mode("append").parquet(folder)
        before = sorted(map(tuple, station_departures(spark, folder, partials, ckpt).collect()), key=repr)
        compact_counts(spark, partials, keys, "departures")
        after = sorted(map(tuple, current_counts(spark, partials, keys, "departures").collect()), key=repr)
        assert before == after


def test_gold_merge_writes_a_day_into_one_file(spark, scratch_dir):
    from pedalwise.streaming.gold_merge import GoldState

    # Made-up joined rentals for the test: three days, each with many groups and riders.
    day = F.make_timestamp_ntz(F.lit(2023), F.lit(6), (F.col("id") % 3 + 1).cast("int"), F.lit(8), F.lit(0), F.lit(0))
    joined = spark.range(0, 3000, 1, 6).select(
        "id", (F.col("id") % 70).alias("user_id"), day.alias("start_time"), F.lit(60_000_000).cast("long").alias("duration_micros"),
        F.lit("Lyon").alias("city_name"), (F.col("id") % 50).cast("string").alias("station_name"),
        F.lit("Electrique").alias("bike_type"), F.lit("Annuel").alias("subscription_type"))
    state = GoldState(spark, os.path.join(scratch_dir, "gold_state"))
    state.merge(joined, 0)
    for path in (state.contributions, state.stored):
        files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
        assert len(files) == 3
    assert state.gold().agg(F.sum("total_rentals")).first()[0] == 3000
