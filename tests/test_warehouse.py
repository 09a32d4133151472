"""Warehouse builds, quarantine counts, join-loss accounting and publication over whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from pedalwise.operators.access import role_tables
from pedalwise.plans import dashboard, gold, publication, quality, silver, warehouse
from pedalwise.sources.tables import WAREHOUSE_TABLES, RawTables

SILVER_FOR_RAW = silver.SILVER_NAMES


def source(name="odd"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def silver_counts(spark, folder):
    return {name: df.count() for name, df in silver.build_silver(RawTables(spark, folder)).items()}


def test_full_refresh_is_repeatable(spark):
    folder = source()
    first = {r.table_name: r.row_count for r in warehouse.run_warehouse_full_refresh(spark, folder).collect()}
    second = {r.table_name: r.row_count for r in warehouse.run_warehouse_full_refresh(spark, folder).collect()}
    assert first == second
    expected = silver_counts(spark, folder)
    assert {k: first[k] for k in expected} == expected
    gold_rows = gold.gold_daily_activity(RawTables(spark, folder)).count()
    lyon = gold.gold_daily_activity(RawTables(spark, folder)).where(F.col("city_name") == "Lyon").count()
    assert first["gold_daily_activity"] == first["gold_daily_activity_marketing_user"] == gold_rows
    assert first["gold_daily_activity_manager_lyon"] == lyon
    published = {r.table_name for r in warehouse.warehouse_area(spark).committed().collect()}
    assert published == set(first)


def test_silver_layer_build_counts(spark):
    folder = source("sf0.01")
    got = {r.table_name: r.row_count for r in warehouse.run_silver_layer_build(spark, folder).collect()}
    assert got == silver_counts(spark, folder)
    assert set(got) == set(SILVER_FOR_RAW.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rejections_explain_every_dropped_row(spark, name):
    folder = source(name)
    raw = RawTables(spark, folder)
    counts = quality.run_silver_rejection_counts(spark, folder).collect()
    assert len(counts) == sum(len(v) for v in quality.REJECTION_REASONS.values())
    rejected = {}
    for r in counts:
        rejected[r.table_name] = rejected.get(r.table_name, 0) + r.rejected_rows
    kept = silver_counts(spark, folder)
    for table in WAREHOUSE_TABLES:
        assert raw.read(table).count() == kept[SILVER_FOR_RAW[table]] + rejected[table], table


def test_join_loss_accounts_for_every_rental(spark):
    raw = RawTables(spark, source())
    loss = {r.reason: r for r in gold.gold_join_loss(raw).collect()}
    assert list(loss) == ["no_bike", "no_station", "no_city", "no_user", "no_subscription", "kept"]
    assert sum(r.rentals for r in loss.values()) == silver.silver_rentals(raw.bike_rentals).count()
    assert loss["kept"].joined_rows == gold.enriched_rentals(raw).count()
    assert gold.gold_daily_activity(raw).agg(F.sum("total_rentals")).first()[0] == \
        gold.enriched_rentals(raw).where(F.col("id").isNotNull()).count()


def test_join_loss_splits_a_hub_station(spark, tmp_path):
    # Half of all rentals start at one station, and a quarter have no bike id.
    for name in ("bikes", "bike_stations", "cities", "user_accounts", "subscriptions"):
        os.symlink(os.path.join(source("sf0.01"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    rentals = RawTables(spark, source("sf0.01")).bike_rentals
    hub = rentals.select("start_station_id").where("start_station_id IS NOT NULL").first()[0]
    (rentals.withColumn("start_station_id", F.when(F.hash("rental_id") % 2 == 0, F.lit(hub)).otherwise(F.col("start_station_id")))
     .withColumn("bike_id", F.when(F.xxhash64("rental_id") % 4 != 0, F.col("bike_id")))
     .repartition(16).write.parquet(str(tmp_path / "bike_rentals.parquet")))
    raw = RawTables(spark, str(tmp_path))
    expected = gold.gold_join_loss(raw).collect()
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        loss = gold.gold_join_loss(raw)
        assert loss.collect() == expected
        assert "skew=true" in loss._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_publication_and_refusals(spark):
    raw = RawTables(spark, source())
    g = gold.gold_daily_activity(raw)
    rows = {(r.role, r.table_name): r.row_count for r in publication.run_gold_role_publication(spark, source()).collect()}
    assert rows[("marketing_user", "gold_daily_activity")] == g.count()
    assert rows[("manager_lyon", "gold_daily_activity")] == g.where(F.col("city_name") == "Lyon").count()
    for role in publication.GOLD_ROLES:
        with pytest.raises(PermissionError):
            role_tables({"gold_daily_activity": g, "user_accounts": raw.user_accounts}, role,
                        ["user_accounts"], publication.GOLD_GRANTS, publication.GOLD_ROW_POLICIES)
    audit = {(r.role, r.city_name): r.gold_rows for r in publication.role_access_audit(g).collect()}
    assert audit.get(("manager_lyon", "Lyon")) == audit.get(("marketing_user", "Lyon"))
    assert all(city == "Lyon" for role, city in audit if role == "manager_lyon")


def test_dashboard_refresh_counts(spark):
    raw = RawTables(spark, source())
    g = gold.gold_daily_activity(raw)
    got = {r.dataset: r.row_count for r in dashboard.run_marketing_dashboard_refresh(spark, source()).collect()}
    cities = g.select("city_name").distinct().count()
    assert got == {"rentals_per_day": g.select("rental_date").distinct().count(),
                   "top_cities": min(3, cities), "duration_by_city": cities}


def test_gold_does_not_depend_on_partitioning(spark):
    from pedalwise.operators.joins import enrich_rentals
    from pedalwise.plans.gold import gold_aggregate

    raw = RawTables(spark, source())

    def build(shuffle):
        t = {name: (raw.read(name).repartition(13) if shuffle else raw.read(name))
             for name in ("bike_rentals", "bikes", "bike_stations", "cities", "user_accounts", "subscriptions")}
        return gold_aggregate(enrich_rentals(
            silver.silver_rentals(t["bike_rentals"]), silver.silver_bikes(t["bikes"]),
            silver.silver_stations(t["bike_stations"], t["cities"]), silver.silver_cities(t["cities"]),
            silver.silver_users(t["user_accounts"]), silver.silver_subscriptions(t["subscriptions"])))

    plain = sorted(map(tuple, build(False).collect()), key=repr)
    shuffled = sorted(map(tuple, build(True).collect()), key=repr)
    assert plain == shuffled
