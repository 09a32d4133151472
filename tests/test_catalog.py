"""Tables published and read by name."""

import pytest
from pyspark.sql import functions as F

from pedalwise.plans import silver
from pedalwise.plans.analytics_schema import publish_analytics_schema
from pedalwise.plans.gold import run_gold_daily_activity
from pedalwise.sources.catalog import named_table, publish_tables, raw_tables
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.tables import RawTables, table_scan
from tests.conftest import sf_dir


def names(spark, schema):
    return {t.name for t in spark.catalog.listTables(schema) if not t.isTemporary}


def test_schema_holds_the_current_tables_after_any_rerun(spark, scratch_dir):
    source = sf_dir("sf0.001")
    raw = RawTables(spark, source)
    first = publish_analytics_schema(spark, raw, f"{scratch_dir}/a", "analytics_test")
    published = names(spark, "analytics_test")
    assert len(published) == 13
    bikes = spark.sql("SELECT * FROM analytics_test.bikes")
    assert bikes.columns == silver.silver_bikes(raw.bikes).columns
    assert sorted(bikes.collect(), key=str) == sorted(silver.silver_bikes(raw.bikes).collect(), key=str)
    gold = spark.table("analytics_test.gold_daily_activity")
    assert sorted(gold.collect(), key=str) == sorted(run_gold_daily_activity(spark, source).collect(), key=str)

    # A run that stopped half-way: one table gone, one from other data, one that no longer belongs.
    stale = f"{scratch_dir}/stale"
    spark.range(3).write.parquet(stale)
    publish_tables(spark, "analytics_test", {"bikes": stale, "old_table": stale})
    assert names(spark, "analytics_test") == {"bikes", "old_table"}
    again = publish_analytics_schema(spark, raw, f"{scratch_dir}/a", "analytics_test")
    assert names(spark, "analytics_test") == published
    assert sorted(again.collect()) == sorted(first.collect())
    types = {(r.table_name, r.column_name): r.data_type for r in again.collect()}
    assert types["bikes_station", "latitude"] == "decimal(18,8)" and types["bikes_rentals", "start_time"] == "timestamp_ntz"


def test_tables_of_other_owners_are_left_alone(spark, scratch_dir):
    spark.sql("CREATE SCHEMA IF NOT EXISTS shared_test")
    spark.range(2).write.saveAsTable("shared_test.theirs")
    path = f"{scratch_dir}/t"
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError, match="theirs"):
        publish_tables(spark, "shared_test", {"mine": path, "theirs": path})
    assert names(spark, "shared_test") == {"theirs"}
    publish_tables(spark, "shared_test", {"mine": path})
    assert names(spark, "shared_test") == {"theirs", "mine"}
    assert named_table(spark, "shared_test", "theirs").count() == 2


def test_a_missing_raw_column_fails_the_read(spark, scratch_dir):
    source = sf_dir("sf0.001")
    table_scan(spark, source, "bikes").drop("status").write.parquet(f"{scratch_dir}/bikes.parquet")
    with pytest.raises(ValueError, match="status"):
        table_scan(spark, scratch_dir, "bikes")
    publish_tables(spark, "raw_test", {"bikes": f"{scratch_dir}/bikes.parquet", "cities": f"{source}/cities.parquet"})
    raw = raw_tables(spark, "raw_test")
    with pytest.raises(ValueError, match="status"):
        raw.bikes
    assert silver.silver_cities(raw.cities).agg(F.count("*")).first()[0] > 0


def test_a_failed_build_keeps_the_earlier_tables(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    spark.range(5).write.parquet(path)
    publish_tables(spark, "kept_test", {"bikes": path})
    broken = RawTables(spark, "", lambda name: table_scan(spark, scratch_dir, name))
    with pytest.raises(Exception):
        publish_analytics_schema(spark, broken, OutputArea(spark, scratch_dir).root, "kept_test")
    assert spark.table("kept_test.bikes").count() == 5
