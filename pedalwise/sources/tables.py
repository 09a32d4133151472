"""Raw warehouse tables: their declared schemas and a reader over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of each raw table as the cleaning jobs expect them. The raw layer declares no keys
# or constraints, so every column is nullable.
_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_DATE, _TS, _MONEY = T.DateType(), T.TimestampNTZType(), T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "bike_stations": _schema(("station_id", _L), ("station_name", _S), ("latitude", _S),
                             ("longitude", _S), ("capacity", _I), ("city_id", _L)),
    "bikes": _schema(("bike_id", _L), ("bike_type", _S), ("model_name", _S), ("status", _S),
                     ("commissioning_date", _DATE)),
    "user_accounts": _schema(("user_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                             ("birthdate", _S), ("registration_date", _S), ("subscription_id", _L)),
    "bike_rentals": _schema(("rental_id", _L), ("bike_id", _L), ("user_id", _L), ("start_station_id", _L),
                            ("end_station_id", _L), ("start_t", _S), ("end_t", _S)),
    "rentals_archive_2022": _schema(("rental_id", _L), ("bike_id", _L), ("user_id", _L), ("start_t", _S),
                                    ("end_t", _S)),
    "cities": _schema(("city_id", _L), ("city_name", _S), ("region", _S)),
    "weather_forecast_hourly": _schema(("forecast_time", _TS), ("city_id", _L), ("temperature_celsius", _D),
                                       ("precipitation_mm", _D)),
    "bike_maintenance_logs": _schema(("log_id", _L), ("bike_id", _L), ("issue_description", _S),
                                     ("report_date", _S), ("cost_eur", _MONEY)),
    "marketing_campaigns": _schema(("campaign_id", _L), ("campaign_name", _S), ("start_date", _DATE),
                                   ("end_date", _DATE), ("budget_eur", _MONEY)),
    "subscriptions": _schema(("subscription_id", _L), ("subscription_type", _S), ("price_eur", _MONEY)),
    "user_session_logs": _schema(("session_id", _L), ("user_id", _L), ("device_type", _S),
                                 ("login_time", _TS), ("duration_seconds", _I)),
    "daily_activity_summary_old": _schema(("summary_date", _DATE), ("total_rentals", _I),
                                          ("total_revenue_eur", _MONEY)),
    "customer_contacts": _schema(("id_client", _S), ("nom", _S), ("prenom", _S), ("email", _S),
                                 ("telephone", _S), ("ville", _S), ("code_postal", _S),
                                 ("montant_achat", _D)),
}

# The eleven raw tables that the Silver layer cleans, in build order.
WAREHOUSE_TABLES = (
    "bike_stations", "bikes", "user_accounts", "bike_rentals", "rentals_archive_2022", "cities",
    "weather_forecast_hourly", "bike_maintenance_logs", "marketing_campaigns", "subscriptions",
    "user_session_logs",
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def check_columns(table: str, stored: Iterable[str], declared: T.StructType) -> None:
    """Raise ``ValueError`` when a stored table lacks a declared column."""
    stored = {c.lower() for c in stored}
    missing = [c for c in declared.names if c.lower() not in stored]
    if missing:
        raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")


def table_scan(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``, raw tables with their declared columns and types.

    Later projections prune the columns further. A declared column that the files lack raises
    ``ValueError``, and a stored column of another type fails the read.
    """
    path, schema = table_path(base, name), RAW_SCHEMAS.get(name)
    stored = spark.read.parquet(path)
    if schema is None:
        return stored
    check_columns(name, stored.columns, schema)
    return spark.read.schema(schema).parquet(path)


class RawTables:
    """Lazy accessor for the raw tables stored under one folder or catalog schema (one handle per table).

    ``reader`` gives the table of a name; by default it reads ``<base>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, base: str, reader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._reader = reader or (lambda name: table_scan(spark, base, name))
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._reader(name)
        return self._tables[name]
