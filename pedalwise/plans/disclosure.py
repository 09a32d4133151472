"""How many people pseudonymised exports still single out, by what an outsider may know about them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import hour_start
from pedalwise.operators.aggregation import group_count, group_count_distinct
from pedalwise.plans.privacy import (
    customer_view, customer_view_sql, protect_customers, pseudonymized_rentals_export, pseudonymized_rentals_export_sql,
    pseudonymized_users_export, pseudonymized_users_export_sql, secret_key,
)
from pedalwise.sources.tables import RawTables


def smallest_groups(df: DataFrame, person: str, known: Sequence[str]) -> DataFrame:
    """``(group_size, persons)``: persons by the size of the smallest group that they are in.

    A group is a distinct combination of the ``known`` columns, NULL being a value like others; its size is
    its number of distinct persons. Rows without a person are left out.
    """
    names = [f"_known_{i}" for i in range(len(known))]
    members = df.where(F.col(person).isNotNull()).select(
        F.col(person).alias("_person"), *(F.col(c).alias(n) for c, n in zip(known, names))).distinct()
    sizes = group_count_distinct(members, names, "_person", "group_size")
    same = reduce(lambda a, b: a & b, (members[n].eqNullSafe(sizes[n]) for n in names))
    smallest = members.join(sizes, same).groupBy("_person").agg(F.min("group_size").alias("group_size"))
    return group_count(smallest, ["group_size"], alias="persons")


def reidentification_risk(raw: RawTables, key: str | bytes) -> DataFrame:
    """The persons of each export by the size of their smallest group; size 1 singles a person out.

    The marketing view is known by place and amount, the user export by birth year, registration and plan,
    and the rental export by start station and hour.
    """
    customers = customer_view(protect_customers(raw.customer_contacts, key), "Analyste_Marketing")
    rentals = pseudonymized_rentals_export(raw.bike_rentals, key).withColumn("start_hour", hour_start("start_time"))
    exports = {
        "customer_view_marketing": (customers, "id_client_pseudo", ["ville_generalisee", "montant_achat"]),
        "pseudonymized_users_export": (pseudonymized_users_export(raw.user_accounts, key), "user_pseudo",
                                       ["birth_year", "registration_date", "sub_id"]),
        "pseudonymized_rentals_export": (rentals, "user_pseudo", ["station_start_id", "start_hour"]),
    }
    return reduce(DataFrame.unionByName, (
        smallest_groups(df, person, known).select(F.lit(name).alias("dataset"), "group_size", "persons")
        for name, (df, person, known) in exports.items()))


def run_reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    return reidentification_risk(RawTables(spark, source), secret_key(spark))


def _risk_sql(dataset: str, export: str, person: str, known: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, group_size, COUNT(*) AS persons FROM (
  SELECT person, MIN(size) AS group_size FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY {known}) AS size
    FROM (SELECT DISTINCT {person} AS person, {known} FROM ({export}) e WHERE {person} IS NOT NULL))
  GROUP BY person) GROUP BY group_size"""


def reidentification_risk_sql(key: str | bytes) -> str:
    return " UNION ALL ".join((
        _risk_sql("customer_view_marketing", customer_view_sql(key, None), "id_client_pseudo", "ville_generalisee, montant_achat"),
        _risk_sql("pseudonymized_users_export", pseudonymized_users_export_sql(key), "user_pseudo",
                  "birth_year, registration_date, sub_id"),
        _risk_sql("pseudonymized_rentals_export", f"""
SELECT *, date_trunc('hour', start_time) AS start_hour FROM ({pseudonymized_rentals_export_sql(key)})""", "user_pseudo",
                  "station_start_id, start_hour")))
