"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["bike_stations", "bikes", "user_accounts", "bike_rentals", "rentals_archive_2022",
          "cities", "weather_forecast_hourly", "bike_maintenance_logs", "marketing_campaigns",
          "subscriptions", "user_session_logs", "customer_contacts", "daily_activity_summary_old"]


SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
                   "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN"}


def duckdb_relation(sql: str, base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql)


def duckdb_rows(sql: str, base: str):
    rel = duckdb_relation(sql, base)
    return rel.columns, rel.fetchall()


def spark_type_as_duckdb(field) -> str:
    name = field.dataType.simpleString()
    return SPARK_TO_DUCKDB.get(name, name.upper())


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return (2, round(float(v), 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2 ** 53 else (4, v)
    return (5, str(v))


def normalize(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(spark_df, sql: str, base: str):
    rel = duckdb_relation(sql, base)
    cols, types, expected = rel.columns, [str(t) for t in rel.types], rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert [spark_type_as_duckdb(f) for f in spark_df.schema.fields] == types, (spark_df.schema, types)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalize(got), normalize(expected)
    for a, b in zip(g, e):
        assert a == b, (a, b)
