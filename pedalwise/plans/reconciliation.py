"""The former system's daily totals against a recount from the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators.aggregation import group_count
from pedalwise.plans.silver import (
    SILVER_ARCHIVE_CTE, SILVER_RENTALS_CTE, silver_rental_archive, silver_rentals, with_ctes,
)
from pedalwise.sources.tables import RawTables


def legacy_summary_reconciliation(raw: RawTables) -> DataFrame:
    """One row per day and legacy total, and per day that only the trips know, with the difference.

    A total that the legacy summary lacks stays NULL, and so does its difference; a day without trips
    counts as 0. Days summarised twice with different totals give two rows.
    """
    trips = silver_rentals(raw.bike_rentals).select("start_time").union(
        silver_rental_archive(raw.rentals_archive_2022).select("start_time"))
    recount = group_count(trips, [F.to_date("start_time").alias("day")], alias="recounted")
    legacy = (raw.daily_activity_summary_old.where("summary_date IS NOT NULL")
              .select(F.col("summary_date").alias("day"), F.col("total_rentals").alias("legacy_rentals"),
                      F.lit(True).alias("listed")).distinct())
    recounted = F.coalesce("recounted", F.lit(0).cast("long"))
    return legacy.join(recount, "day", "full").select(
        "day", F.coalesce("listed", F.lit(False)).alias("in_summary"), "legacy_rentals", recounted.alias("recounted_rentals"),
        (F.col("legacy_rentals").cast("long") - recounted).alias("difference"))


def run_legacy_summary_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return legacy_summary_reconciliation(RawTables(spark, source))


LEGACY_SUMMARY_RECONCILIATION_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_ARCHIVE_CTE) + """,
recount AS (SELECT CAST(start_time AS DATE) AS day, COUNT(*) AS n FROM (
    SELECT start_time FROM silver_rentals UNION ALL SELECT start_time FROM silver_archive) GROUP BY 1),
summary AS (SELECT DISTINCT summary_date AS day, total_rentals FROM daily_activity_summary_old WHERE summary_date IS NOT NULL)
SELECT day, TRUE AS in_summary, total_rentals AS legacy_rentals, COALESCE(n, 0) AS recounted_rentals,
       CAST(total_rentals AS BIGINT) - COALESCE(n, 0) AS difference
FROM summary LEFT JOIN recount USING (day)
UNION ALL SELECT day, FALSE, NULL, n, NULL FROM recount WHERE day NOT IN (SELECT day FROM summary)"""
