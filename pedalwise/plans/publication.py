"""Publishing Gold per role: grants, row policies, per-role datasets and the access audit."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators.access import role_predicate, role_tables
from pedalwise.plans.gold import GOLD_COLUMNS, GOLD_TABLE, gold_daily_activity, gold_sql
from pedalwise.session import checkpoint_root, warehouse_root
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.tables import RawTables

# Which tables each role may read.
GOLD_GRANTS: dict[str, tuple[str, ...]] = {
    "marketing_user": (GOLD_TABLE,),
    "manager_lyon": (GOLD_TABLE,),
}

# Row policies as SQL predicates, per (table, role). A role without one sees no rows.
GOLD_ROW_POLICIES: dict[tuple[str, str], str] = {
    (GOLD_TABLE, "marketing_user"): "true",
    (GOLD_TABLE, "manager_lyon"): "city_name = 'Lyon'",
}

GOLD_ROLES = ("marketing_user", "manager_lyon")


def gold_rows_by_role(gold: DataFrame, roles=GOLD_ROLES, policies=GOLD_ROW_POLICIES) -> DataFrame:
    """One row per (role, Gold row the role may see), role first.

    One pass over Gold: each row carries the list of roles whose predicate accepts it and is
    repeated once per such role.
    """
    seen_by = F.array(*[F.when(F.coalesce(role_predicate(role, GOLD_TABLE, policies), F.lit(False)),
                               F.lit(role)) for role in roles])
    return (gold.select(F.explode(F.array_compact(seen_by)).alias("role"), *GOLD_COLUMNS))


def role_access_audit(gold: DataFrame, roles=GOLD_ROLES, policies=GOLD_ROW_POLICIES) -> DataFrame:
    """Visible Gold rows (groups, not rentals) per role and city."""
    return (gold_rows_by_role(gold, roles, policies)
            .groupBy("role", "city_name").agg(F.count(F.lit(1)).alias("gold_rows")))


def publish_for_roles(spark: SparkSession, tables: dict[str, DataFrame], area: OutputArea,
                      grants=GOLD_GRANTS, policies=GOLD_ROW_POLICIES) -> DataFrame:
    """Write each role's granted tables, filtered by its row policy, as one published snapshot.

    Output tables are named ``<table>_<role>``. Returns ``role, table_name, row_count``.
    """
    run = area.start_run()
    published = {}
    for role, granted in grants.items():
        for table, df in role_tables(tables, role, granted, grants, policies).items():
            published[f"{table}_{role}"] = (role, table, df)
    run.write_all({name: df for name, (_, _, df) in published.items()})
    counts = run.commit()
    mapping = spark.createDataFrame([(name, role, table) for name, (role, table, _) in published.items()],
                                    "table_name STRING, role STRING, source_table STRING")
    return (counts.join(mapping, "table_name")
            .select("role", F.col("source_table").alias("table_name"), "row_count"))


def publication_area(spark: SparkSession) -> OutputArea:
    return OutputArea(spark, f"{warehouse_root(spark)}/pedalwise/published")


# --- runners -----------------------------------------------------------------------------------

def run_gold_rows_by_role(spark: SparkSession, source: str) -> DataFrame:
    return gold_rows_by_role(gold_daily_activity(RawTables(spark, source)))


def run_role_access_audit(spark: SparkSession, source: str) -> DataFrame:
    return role_access_audit(gold_daily_activity(RawTables(spark, source)))


def run_gold_role_publication(spark: SparkSession, source: str) -> DataFrame:
    """Publish each role's granted Gold dataset; returns role, table and rows published."""
    checkpoint_root(spark)
    # Computed once and reused by every role's dataset.
    gold = gold_daily_activity(RawTables(spark, source)).checkpoint()
    return publish_for_roles(spark, {GOLD_TABLE: gold}, publication_area(spark))


# --- reference SQL (DuckDB) --------------------------------------------------------------------


GOLD_ROWS_BY_ROLE_SQL = gold_sql(
    "SELECT 'marketing_user' AS role, * FROM gold UNION ALL "
    "SELECT 'manager_lyon' AS role, * FROM gold WHERE city_name = 'Lyon'")
ROLE_ACCESS_AUDIT_SQL = gold_sql(
    "SELECT role, city_name, COUNT(*) AS gold_rows FROM ("
    "SELECT 'marketing_user' AS role, city_name FROM gold UNION ALL "
    "SELECT 'manager_lyon' AS role, city_name FROM gold WHERE city_name = 'Lyon') GROUP BY ALL")
