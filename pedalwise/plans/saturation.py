"""Stations that run full or empty: how many bikes stood at each of them, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import duration_micros, total_micros
from pedalwise.operators.neighbours import with_before, with_next
from pedalwise.plans.silver import SILVER_RENTALS_CTE, SILVER_STATIONS_CTE, silver_rentals, silver_stations, with_ctes
from pedalwise.sources.tables import RawTables

_MICROS_PER_HOUR = 3_600_000_000


def standing_bikes(trips: DataFrame) -> DataFrame:
    """``(station_id, since, until)``: when a bike stood at a station between its trips.

    A bike stands where its last trip ended until its next one starts, or until the latest end of any trip. While
    one of several overlapping trips goes on, it stands nowhere. Of trips that end together, the one that started last counts.
    """
    # Structs compare field by field with NULL as the smallest value.
    ends = trips.where("bike_id IS NOT NULL").groupBy("bike_id", "end_time").agg(
        F.max(F.struct("start_time", "id", "station_end_id"))["station_end_id"].alias("station_id"),
        F.min("start_time").alias("start_time"))
    # Any trip that ends later takes the bike away when it starts, so the earliest of these starts counts.
    later = with_before(ends, "bike_id", "end_time", F.min, "start_time", descending=True)
    last = trips.agg(F.max("end_time")).scalar()
    return (later.select("station_id", F.col("end_time").alias("since"),
                         F.coalesce(F.least("_today", "_other_days"), last).alias("until"))
            .where("station_id IS NOT NULL AND until > since"))


def station_saturation(raw: RawTables) -> DataFrame:
    """Per station the most bikes at one moment, and the hours in which no dock or no bike was free.

    The time from the first start to the last end of any trip counts. ``full_hours`` is NULL for stations without docks.
    """
    trips = silver_rentals(raw.bike_rentals)
    moves = (standing_bikes(trips)
             .select("station_id", F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                                                     F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("m"))
             .groupBy("station_id", "m.at").agg(F.sum("m.change").alias("change")))
    counted = with_before(moves, "station_id", "at", F.sum, "change").select(
        "station_id", "at", (F.col("change") + F.coalesce("_today", F.lit(0)) + F.coalesce("_other_days", F.lit(0))).alias("bikes"))
    levels = (with_next(counted, "station_id", F.to_date("at"), [F.col("at")], F.struct("at")).where("bikes > 0")
              .groupBy(F.col("station_id").alias("_at_station"), "bikes")
              .agg(total_micros(duration_micros("at", "_next.at")).alias("micros")))

    stations = silver_stations(raw.bike_stations, raw.cities).select("station_id", "station_name", "city_id", "capacity")
    whole = F.coalesce(trips.agg(duration_micros(F.min("start_time"), F.max("end_time"))).scalar(), F.lit(0))
    hours = lambda micros: micros.cast("double") / F.lit(float(_MICROS_PER_HOUR))
    some, full = (F.coalesce(F.sum(m), F.lit(0)) for m in (F.col("micros"), F.when(F.col("bikes") >= F.col("capacity"), F.col("micros"))))
    return (stations.join(levels, F.col("station_id") == F.col("_at_station"), "left")
            .groupBy(*stations.columns)
            .agg(F.coalesce(F.max("bikes"), F.lit(0)).alias("peak_bikes"), some.alias("_some"), full.alias("_full"))
            .select(*stations.columns, "peak_bikes",
                    F.when(F.col("capacity") > 0, hours(F.col("_full"))).when(F.col("capacity") < 0, hours(whole)).alias("full_hours"),
                    hours(whole - F.col("_some")).alias("empty_hours")))


def run_station_saturation(spark: SparkSession, source: str) -> DataFrame:
    return station_saturation(RawTables(spark, source))


STATION_SATURATION_SQL = with_ctes(SILVER_RENTALS_CTE, SILVER_STATIONS_CTE) + """,
span AS (SELECT MIN(start_time) AS first_start, MAX(end_time) AS last_end FROM silver_rentals),
moments AS (
  SELECT bike_id, start_time AS moment FROM silver_rentals WHERE bike_id IS NOT NULL
  UNION SELECT bike_id, end_time FROM silver_rentals WHERE bike_id IS NOT NULL),
steps AS (SELECT bike_id, moment, lead(moment, 1, (SELECT last_end FROM span)) OVER (PARTITION BY bike_id ORDER BY moment) AS until FROM moments),
riding AS (
  SELECT DISTINCT s.bike_id, s.moment FROM steps s JOIN silver_rentals r
    ON r.bike_id = s.bike_id AND r.start_time <= s.moment AND s.moment < r.end_time),
last_trips AS (
  SELECT bike_id, end_time, station_end_id FROM silver_rentals QUALIFY row_number() OVER (
    PARTITION BY bike_id, end_time ORDER BY start_time DESC, id DESC NULLS LAST, station_end_id DESC NULLS LAST) = 1),
standing AS (
  SELECT t.station_end_id AS station_id, s.moment, s.until
  FROM (SELECT * FROM steps ANTI JOIN riding USING (bike_id, moment)) s
  ASOF JOIN last_trips t ON t.bike_id = s.bike_id AND t.end_time <= s.moment WHERE s.until > s.moment),
moves AS (
  SELECT station_id, moment, SUM(change) AS change
  FROM (SELECT station_id, moment, 1 AS change FROM standing UNION ALL SELECT station_id, until, -1 FROM standing) GROUP BY ALL),
levels AS (
  SELECT station_id, SUM(change) OVER w AS bikes, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS micros
  FROM moves WINDOW w AS (PARTITION BY station_id ORDER BY moment))
SELECT s.station_id, s.station_name, s.city_id, s.capacity, CAST(COALESCE(MAX(l.bikes), 0) AS BIGINT) AS peak_bikes,
       CASE WHEN s.capacity <> 0 THEN CAST(COALESCE(SUM(l.micros) FILTER (l.bikes >= s.capacity), 0) AS DOUBLE) / 3600000000 END AS full_hours,
       CAST((SELECT epoch_us(last_end) - epoch_us(first_start) FROM span) - COALESCE(SUM(l.micros) FILTER (l.bikes > 0), 0) AS DOUBLE)
         / 3600000000 AS empty_hours
FROM silver_stations s LEFT JOIN levels l ON l.station_id = s.station_id
GROUP BY s.station_id, s.station_name, s.city_id, s.capacity"""
