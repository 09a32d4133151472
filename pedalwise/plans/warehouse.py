"""Warehouse builds: the whole Silver layer, and the full refresh (Silver, Gold, role datasets).

Each build writes into a fresh run folder of its output area and publishes the run only once
every table is stored (see ``sources.layers``), so a rerun -- or a rerun after a crash at any
point -- publishes exactly the same tables and rows, and nothing from an earlier run survives
in the published set. Independent Silver writes are submitted concurrently.

The full refresh reads its Gold inputs back from the stored Silver tables: the cleaning work
is done once, and Gold starts from compact, typed Parquet instead of raw text timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalwise.operators.access import role_tables
from pedalwise.operators.joins import enrich_rentals
from pedalwise.plans.gold import GOLD_TABLE, gold_aggregate, grouping_tasks
from pedalwise.plans.publication import GOLD_GRANTS, GOLD_ROW_POLICIES
from pedalwise.plans.silver import build_silver, for_storage
from pedalwise.session import warehouse_root
from pedalwise.sources.layers import OutputArea, materialize_layer
from pedalwise.sources.tables import RawTables


def silver_area(spark: SparkSession) -> OutputArea:
    return OutputArea(spark, f"{warehouse_root(spark)}/pedalwise/silver")


def warehouse_area(spark: SparkSession) -> OutputArea:
    return OutputArea(spark, f"{warehouse_root(spark)}/pedalwise/warehouse")


def silver_layer_build(spark: SparkSession, raw: RawTables, area: OutputArea) -> DataFrame:
    """Clean every raw table into its Silver table as one published snapshot."""
    return materialize_layer(spark, area.root, for_storage(build_silver(raw)))


def warehouse_full_refresh(spark: SparkSession, raw: RawTables, area: OutputArea) -> DataFrame:
    """Rebuild Silver, Gold and each role's Gold dataset as one published snapshot."""
    run = area.start_run()
    run.write_all(for_storage(build_silver(raw)))
    stored = {name: spark.read.parquet(path) for name, path in run.written.items()}
    enriched = enrich_rentals(stored["bikes_rentals"], stored["bikes"], stored["bikes_station"],
                              stored["cities"], stored["user_accounts"], stored["subscriptions"])
    gold_path = run.write(GOLD_TABLE, gold_aggregate(enriched, grouping_tasks(stored["bikes_rentals"])))
    gold = spark.read.parquet(gold_path)
    per_role = {}
    for role, granted in GOLD_GRANTS.items():
        for table, df in role_tables({GOLD_TABLE: gold}, role, granted, GOLD_GRANTS, GOLD_ROW_POLICIES).items():
            per_role[f"{table}_{role}"] = df
    run.write_all(per_role)
    return run.commit()


# --- runners -----------------------------------------------------------------------------------

def run_silver_layer_build(spark: SparkSession, source: str) -> DataFrame:
    return silver_layer_build(spark, RawTables(spark, source), silver_area(spark))


def run_warehouse_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    return warehouse_full_refresh(spark, RawTables(spark, source), warehouse_area(spark))
