"""The warehouse as named SQL tables: all Silver tables and Gold in one schema, for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalwise.operators.joins import enrich_rentals
from pedalwise.plans.gold import GOLD_TABLE, gold_aggregate, grouping_tasks
from pedalwise.plans.silver import build_silver, for_storage, silver_daily_summary
from pedalwise.session import warehouse_root
from pedalwise.sources.catalog import describe_tables, publish_tables
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.tables import RawTables

ANALYTICS_SCHEMA = "analytics"


def publish_analytics_schema(spark: SparkSession, raw: RawTables, root: str, schema: str = ANALYTICS_SCHEMA) -> DataFrame:
    """Clean all raw tables, build Gold from them, and publish the thirteen tables as ``schema.<name>``.

    The files go into a fresh folder under ``root``; the names follow once all of them are stored, so a
    failed build leaves the earlier tables as they are. Returns the columns of the published tables with
    their types and row counts.
    """
    run = OutputArea(spark, root).start_run()
    silver = build_silver(raw) | {"daily_activity_summary_old": silver_daily_summary(raw.daily_activity_summary_old)}
    run.write_all(for_storage(silver))
    stored = {name: spark.read.parquet(path) for name, path in run.written.items()}
    run.write(GOLD_TABLE, gold_aggregate(enrich_rentals(
        stored["bikes_rentals"], stored["bikes"], stored["bikes_station"], stored["cities"], stored["user_accounts"],
        stored["subscriptions"]), grouping_tasks(stored["bikes_rentals"])))
    publish_tables(spark, schema, run.written)
    return describe_tables(spark, schema, list(run.written))


def run_analytics_schema_publication(spark: SparkSession, source: str) -> DataFrame:
    return publish_analytics_schema(spark, RawTables(spark, source), f"{warehouse_root(spark)}/pedalwise/analytics")
