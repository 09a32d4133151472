"""Joins: semi-join filters and the rental enrichment chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.functions.temporal import duration_micros


def drop_orphans(child: DataFrame, parent: DataFrame, child_key: str,
                 parent_key: str | None = None) -> DataFrame:
    """Keep child rows whose key exists in ``parent``: a semi join.

    NULL and unknown keys are dropped and a row is never duplicated, however often its key
    repeats in the parent.
    """
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_semi")


def enrich_rentals(rentals: DataFrame, bikes: DataFrame, stations: DataFrame, cities: DataFrame,
                   users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Inner-join Silver rentals to bike, start station, its city, user and the user's plan.

    A rental missing any match is dropped; several matches multiply it. Output: ``id, user_id,
    start_time, duration_minutes, duration_micros, bike_type, station_name, city_name,
    subscription_type``.

    The two small reference lists are joined to their dimension first (stations with cities,
    users with plans), so the large rental table is shuffled once per growing dimension. Joins that
    drop more rentals come first (stations, then users, then bikes), so later shuffles carry fewer
    rows. All joins are left to the planner: broadcast when measured sizes show that a side is
    small, sort-merge otherwise, with adaptive skew handling for hot keys such as the hub station.
    """
    city_dim = cities.select("city_id", "city_name").where(F.col("city_id").isNotNull())
    plan_dim = (subscriptions.select("sub_id", F.col("sub_type").alias("subscription_type"))
                .where(F.col("sub_id").isNotNull()))
    station_dim = (stations.select(F.col("station_id").alias("station_start_id"), "station_name",
                                   "city_id")
                   .where(F.col("station_start_id").isNotNull() & F.col("city_id").isNotNull())
                   .join(city_dim, "city_id").drop("city_id"))
    user_dim = (users.select("user_id", "sub_id")
                .where(F.col("user_id").isNotNull() & F.col("sub_id").isNotNull())
                .join(plan_dim, "sub_id").drop("sub_id"))
    bike_dim = bikes.select("bike_id", "bike_type").where(F.col("bike_id").isNotNull())
    return (rentals.select("id", "bike_id", "user_id", "station_start_id", "start_time",
                           "duration_minutes",
                           duration_micros("start_time", "end_time").alias("duration_micros"))
            .join(station_dim, "station_start_id")
            .join(user_dim, "user_id")
            .join(bike_dim, "bike_id")
            .select("id", "user_id", "start_time", "duration_minutes", "duration_micros",
                    "bike_type", "station_name", "city_name", "subscription_type"))
