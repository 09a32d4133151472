"""Where bikes go without riders: relocations between stations, and bikes that stand idle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import duration_micros, exact_mean_minutes, total_micros
from pedalwise.operators.aggregation import group_avg_rounded
from pedalwise.operators.neighbours import with_next
from pedalwise.plans.silver import (
    SILVER_BIKES_CTE, SILVER_MAINTENANCE_CTE, SILVER_RENTALS_CTE, silver_bikes, silver_maintenance, silver_rentals, with_ctes,
)
from pedalwise.sources.tables import RawTables


def bike_relocation_flows(raw: RawTables) -> DataFrame:
    """Relocations per drop-off and next pick-up station: how many, of how many bikes, after what idle time.

    A bike was relocated if its next rental starts at another station than the last one ended at, and not
    before that end. Repeated rental rows count once.
    """
    trips = silver_rentals(raw.bike_rentals).where("bike_id IS NOT NULL").drop("duration_minutes").distinct()
    order = [F.asc_nulls_last(c) for c in ("start_time", "end_time", "id", "user_id", "station_start_id", "station_end_id")]
    following = F.struct("start_time", F.col("station_start_id").alias("station_id"))
    moved = with_next(trips, "bike_id", F.to_date("start_time"), order, following).where(
        "station_end_id != _next.station_id AND _next.start_time >= end_time")
    idle = duration_micros("end_time", "_next.start_time")
    return (moved.groupBy(F.col("station_end_id").alias("from_station_id"), F.col("_next.station_id").alias("to_station_id"))
            .agg(F.count("*").alias("relocations"), F.count_distinct("bike_id").alias("distinct_bikes"),
                 total_micros(idle).alias("_micros"))
            .select("from_station_id", "to_station_id", "relocations", "distinct_bikes",
                    exact_mean_minutes("_micros", "relocations").alias("average_idle_minutes")))


def idle_bikes_by_station(raw: RawTables) -> DataFrame:
    """Each bike's last known station, the end of its last rental, and the days since then.

    Days count up to the latest end of any rental in the data, so the result does not depend on today's date.
    """
    trips = silver_rentals(raw.bike_rentals)
    # Structs compare field by field with NULL as the smallest value, so the maximum is the last rental.
    last = trips.groupBy("bike_id").agg(F.max(F.struct("end_time", "start_time", "id", "station_end_id")).alias("last"))
    bikes = silver_bikes(raw.bikes).select("bike_id").distinct()
    until = trips.agg(F.max("end_time")).scalar()
    return (bikes.join(last, "bike_id", "left")
            .select("bike_id", F.col("last.station_end_id").alias("last_station_id"), F.col("last.end_time").alias("last_end_time"),
                    F.date_diff(F.to_date(until), F.to_date("last.end_time")).alias("idle_days")))


def repair_cost_by_month(raw: RawTables) -> DataFrame:
    """Average repair cost per month of the report, to see whether repairs get dearer.

    Tickets without a readable date form a group of their own; tickets without a cost do not count.
    """
    tickets = silver_maintenance(raw.bike_maintenance_logs)
    return group_avg_rounded(tickets, [F.trunc("maintenance_date", "month").alias("month")], "cost_eur", alias="average_cost_eur")


def run_repair_cost_by_month(spark: SparkSession, source: str) -> DataFrame:
    return repair_cost_by_month(RawTables(spark, source))


def run_bike_relocation_flows(spark: SparkSession, source: str) -> DataFrame:
    return bike_relocation_flows(RawTables(spark, source))


def run_idle_bikes_by_station(spark: SparkSession, source: str) -> DataFrame:
    return idle_bikes_by_station(RawTables(spark, source))


BIKE_RELOCATION_FLOWS_SQL = with_ctes(SILVER_RENTALS_CTE) + """
SELECT station_end_id AS from_station_id, next_station AS to_station_id, COUNT(*) AS relocations,
       COUNT(DISTINCT bike_id) AS distinct_bikes,
       CAST(SUM(epoch_us(next_start) - epoch_us(end_time)) AS DOUBLE) / (COUNT(*) * 60000000.0) AS average_idle_minutes
FROM (SELECT *, lead(station_start_id) OVER w AS next_station, lead(start_time) OVER w AS next_start
      FROM (SELECT DISTINCT * FROM silver_rentals WHERE bike_id IS NOT NULL)
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, end_time, id NULLS LAST, user_id NULLS LAST,
                   station_start_id NULLS LAST, station_end_id NULLS LAST))
WHERE station_end_id <> next_station AND next_start >= end_time GROUP BY ALL"""

IDLE_BIKES_BY_STATION_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_BIKES_CTE) + """
SELECT b.bike_id, r.station_end_id AS last_station_id, r.end_time AS last_end_time,
       CAST(date_diff('day', r.end_time, (SELECT MAX(end_time) FROM silver_rentals)) AS INTEGER) AS idle_days
FROM (SELECT DISTINCT bike_id FROM silver_bikes) b
LEFT JOIN (SELECT * FROM silver_rentals QUALIFY row_number() OVER (
    PARTITION BY bike_id ORDER BY end_time DESC, start_time DESC, id DESC NULLS LAST, station_end_id DESC NULLS LAST) = 1) r
  ON r.bike_id = b.bike_id"""

REPAIR_COST_BY_MONTH_SQL = with_ctes(SILVER_MAINTENANCE_CTE) + """
SELECT CAST(date_trunc('month', maintenance_date) AS DATE) AS month,
       (2 * CAST(SUM(cost_eur) * 100 AS BIGINT) + COUNT(cost_eur)) // (2 * COUNT(cost_eur)) / 100.0::DOUBLE AS average_cost_eur
FROM silver_maintenance GROUP BY 1"""
