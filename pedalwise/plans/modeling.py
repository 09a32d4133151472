"""Models over the cleaned tables, trained and applied with Spark ML (distributed fitting).

* ``weather_demand_model``: daily rentals relative to the city's usual level, regressed on temperature,
  precipitation and weekends, then applied to the daily weather forecasts.
* ``rider_segments``: riders clustered by age, plan and usage with k-means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import MICROS_PER_MINUTE, duration_micros, total_micros
from pedalwise.plans import silver
from pedalwise.plans.analytics import age_in_years
from pedalwise.session import checkpoint_root
from pedalwise.sources.tables import RawTables

# Forecast values outside these bounds are sentinels or sensor errors, not weather.
PLAUSIBLE_TEMPERATURE = (-50.0, 55.0)
PLAUSIBLE_PRECIPITATION = (0.0, 500.0)


def daily_city_weather(weather: DataFrame) -> DataFrame:
    """Daily mean temperature and total precipitation per city from raw forecasts.

    Missing and implausible readings are left out, not taken for zero.
    """
    lo_t, hi_t = PLAUSIBLE_TEMPERATURE
    lo_p, hi_p = PLAUSIBLE_PRECIPITATION
    ok = (F.col("city_id").isNotNull() & F.col("temperature_celsius").between(lo_t, hi_t)
          & ~F.isnan("temperature_celsius") & F.col("precipitation_mm").between(lo_p, hi_p)
          & ~F.isnan("precipitation_mm"))
    return (weather.where(ok & F.col("forecast_time").isNotNull()).groupBy(F.to_date("forecast_time").alias("day"), "city_id")
            .agg(F.avg("temperature_celsius").alias("mean_temperature_celsius"),
                 F.sum("precipitation_mm").alias("total_precipitation_mm")))


def daily_city_rentals(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    per_station_day = (rentals.groupBy(F.to_date("start_time").alias("day"), "station_start_id")
                       .agg(F.count(F.lit(1)).alias("_n")))
    return (per_station_day.join(stations.select(F.col("station_id").alias("station_start_id"), "city_id"),
                                 "station_start_id")
            .groupBy("day", "city_id").agg(F.sum("_n").cast("bigint").alias("rentals")))


WEATHER_FEATURES = ("mean_temperature_celsius", "total_precipitation_mm")


class DemandModel:
    """Daily rentals as the city's usual number times a linear factor of weather and weekend.

    Each city enters through its mean only, so the regression has the same few terms for any number of
    cities. Cities unknown from the training days are taken to be like the average city.
    """

    def __init__(self, days: DataFrame, features: Sequence[str] = WEATHER_FEATURES):
        self.features = ["weekend", *features]
        self.usual = days.groupBy("city_id").agg(F.avg("rentals").alias("usual"))
        self.average = self.usual.agg(F.avg("usual")).first()[0] or 0.0
        terms = ["usual", *(f"usual_{f}" for f in self.features)]
        self.model = Pipeline(stages=[
            VectorAssembler(inputCols=terms, outputCol="terms"),
            LinearRegression(featuresCol="terms", labelCol="rentals", predictionCol="predicted_rentals", fitIntercept=False,
                             solver="normal"),
        ]).fit(self._with_terms(days))

    def _with_terms(self, days: DataFrame) -> DataFrame:
        placed = days.join(self.usual, "city_id", "left").fillna(self.average, ["usual"])
        return placed.withColumns({f"usual_{f}": F.col("usual") * F.col(f) for f in self.features})

    def predict(self, days: DataFrame) -> DataFrame:
        """``days`` with ``predicted_rentals``, which is never negative."""
        predicted = self.model.transform(self._with_terms(days))
        return predicted.select(*days.columns, F.greatest("predicted_rentals", F.lit(0.0)).alias("predicted_rentals"))


def _city_days(raw: RawTables) -> DataFrame:
    """One row per (day, city) with forecast weather and observed rentals (NULL when none)."""
    weather = daily_city_weather(raw.weather_forecast_hourly)
    stations = silver.silver_stations(raw.bike_stations, raw.cities)
    rentals = daily_city_rentals(silver.silver_rentals(raw.bike_rentals), stations)
    # Checkpointed because fitting and scoring both read it.
    checkpoint_root(raw.spark)
    return (weather.join(rentals, ["day", "city_id"], "left")
            .withColumn("weekend", (F.dayofweek("day").isin(1, 7)).cast("double"))
            .checkpoint())


def weather_demand_model(raw: RawTables) -> DataFrame:
    """Observed and predicted daily rentals per (day, city) for every day with a forecast.

    The model learns from the city-days with rentals and plausible weather (see ``DemandModel``).
    """
    days = _city_days(raw)
    return DemandModel(days.where(F.col("rentals").isNotNull())).predict(days).select(
        "day", "city_id", *WEATHER_FEATURES, "rentals", "predicted_rentals")


def evaluate_demand(days: DataFrame) -> dict[str, float]:
    """Root mean squared error on held-out days, for the model with and without weather, and for the mean.

    Every fifth day, by its hash, is held out in all cities.
    """
    held_out = F.pmod(F.xxhash64("day"), F.lit(5)) == 0
    train, test = days.where(~held_out), days.where(held_out)
    mean = train.agg(F.avg("rentals")).first()[0]
    predicted = {"with_weather": DemandModel(train).predict(test), "without_weather": DemandModel(train, ()).predict(test),
                 "mean": test.withColumn("predicted_rentals", F.lit(mean))}
    error = F.sqrt(F.avg((F.col("predicted_rentals") - F.col("rentals")) ** 2))
    return {name: df.agg(error).first()[0] for name, df in predicted.items()}


def evaluate_weather_demand_model(raw: RawTables) -> dict[str, float]:
    """``evaluate_demand`` on the observed city-days of the raw tables."""
    return evaluate_demand(_city_days(raw).where(F.col("rentals").isNotNull()))


SEGMENT_FEATURES = ["age", "rentals", "total_minutes", "peak_hour_share", "night_share", "devices"]


def rider_features(raw: RawTables) -> DataFrame:
    """Per Silver user: age at the last rental (for riders without one, at the last of anyone), plan, rentals, riding minutes, commuting and night shares,
    and distinct app devices. Users listed twice are merged (the latest birthdate wins)."""
    users = (silver.silver_users(raw.user_accounts)
             .groupBy("user_id").agg(F.max("birthdate").alias("birthdate"), F.max("sub_id").alias("sub_id")))
    rentals = silver.silver_rentals(raw.bike_rentals).where(F.col("user_id").isNotNull())
    hour = F.hour("start_time")
    usage = (rentals.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("rentals"),
                  (total_micros(duration_micros("start_time", "end_time")) / F.lit(float(MICROS_PER_MINUTE)))
                  .alias("total_minutes"),
                  F.avg(F.when(hour.between(7, 9) | hour.between(17, 19), 1.0).otherwise(0.0))
                  .alias("peak_hour_share"),
                  F.avg(F.when((hour >= 22) | (hour < 6), 1.0).otherwise(0.0)).alias("night_share"),
                  F.max("start_time").alias("_last")))
    devices = (silver.silver_sessions(raw.user_session_logs).where(F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.count_distinct("device_type").alias("devices")))
    reference_day = F.to_date(F.coalesce("_last", rentals.agg(F.max("start_time")).scalar()))
    return (users.join(usage, "user_id", "left").join(devices, "user_id", "left")
            .select("user_id", "sub_id",
                    age_in_years("birthdate", reference_day).alias("age"),
                    F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    F.coalesce("total_minutes", F.lit(0.0)).alias("total_minutes"),
                    F.coalesce("peak_hour_share", F.lit(0.0)).alias("peak_hour_share"),
                    F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
                    F.coalesce("devices", F.lit(0)).alias("devices")))


def rider_segments(raw: RawTables, k: int = 5, seed: int = 7) -> DataFrame:
    """Riders with their segment: k-means over standardised features plus the plan (one-hot).

    A missing age is replaced by the median age so that such riders still get a segment.
    """
    # One row per rider; checkpointed because every pipeline stage is fitted over it.
    checkpoint_root(raw.spark)
    features = rider_features(raw).checkpoint()
    filled = (features.withColumn("age_value", F.col("age").cast("double"))
              .withColumn("plan_key", F.coalesce(F.col("sub_id").cast("string"), F.lit("none"))))
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age_value"], outputCols=["age_filled"], strategy="median"),
        StringIndexer(inputCol="plan_key", outputCol="plan_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["plan_index"], outputCols=["plan_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=["age_filled", "rentals", "total_minutes", "peak_hour_share",
                                   "night_share", "devices"], outputCol="usage"),
        StandardScaler(inputCol="usage", outputCol="usage_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["usage_scaled", "plan_vector"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(filled)
    return model.transform(filled).select("user_id", "sub_id", *SEGMENT_FEATURES, "segment")


def run_weather_demand_model(spark: SparkSession, source: str) -> DataFrame:
    return weather_demand_model(RawTables(spark, source))


def run_rider_segments(spark: SparkSession, source: str) -> DataFrame:
    return rider_segments(RawTables(spark, source))
