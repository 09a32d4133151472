"""Customer files: robust CSV ingestion and the end-to-end de-identification export."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.plans.privacy import customer_column_policy, customer_view, protect_customers, role_slug
from pedalwise.sources.csv import csv_sink, read_csv_with_fallback
from pedalwise.sources.layers import OutputArea, Run

# Typed columns of a customer export; every other column stays text.
CUSTOMER_TYPES = {"montant_achat": "double"}

# Texts that spreadsheets and data tools write for a missing value.
MISSING_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                 "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

PROTECTED_FILE = "clients_data_protege"
PROTECTED_DELIVERIES = "customers_protected"
VIEW_PREFIX = "clients_data_view_"


def read_customer_csv(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """A customer CSV as text columns (amount as double), in UTF-8 or else Latin-1."""
    return read_csv_with_fallback(spark, path, CUSTOMER_TYPES, multi_line=True)


def read_customer_delivery(spark: SparkSession, path: str, fmt: str = "csv",
                           missing: Collection[str] = MISSING_TEXTS) -> DataFrame:
    """Read a customer delivery, ``fmt`` being csv or parquet, with the same result for the same values.

    Values that equal one of the texts in ``missing`` become NULL, as does an amount that is not a number.
    All other text is kept verbatim. Another format raises ``ValueError``.
    """
    if fmt == "csv":
        customers, _ = read_csv_with_fallback(spark, path, multi_line=True)
    elif fmt == "parquet":
        customers = spark.read.parquet(path)
    else:
        raise ValueError(f"customer deliveries come as csv or parquet, not {fmt}")
    customers = customers.withColumns({
        f.name: F.when(~F.col(f.name).isin(*missing), F.col(f.name)) for f in customers.schema
        if isinstance(f.dataType, T.StringType)} if missing else {})
    return customers.withColumns({
        name: F.nanvl(F.col(name).cast(kind), F.lit(None).cast(kind)) for name, kind in CUSTOMER_TYPES.items()
        if name in customers.columns})


def protect_deliveries(spark: SparkSession, deliveries: Iterable[tuple[str, str]], area_root: str, key: str | bytes,
                       missing: Collection[str] = MISSING_TEXTS) -> DataFrame:
    """De-identify deliveries, given as (path, format), into one table that holds no raw personal data.

    One row per delivered row. Only the protected columns and the amount are written, into a fresh run
    folder of ``area_root``; returns them as stored.
    """
    customers = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                       (read_customer_delivery(spark, path, fmt, missing) for path, fmt in deliveries))
    protected = protect_customers(customers, key, keep_raw=False).select(
        "id_client_pseudo", "nom_masque", "prenom_masque", "telephone_masque", "ville_generalisee", "email_hash", "montant_achat")
    area = OutputArea(spark, area_root)
    run = area.start_run()
    path = run.write(PROTECTED_DELIVERIES, protected)
    run.commit()
    return spark.read.schema(protected.schema).parquet(path)


def export_role_views(protected: DataFrame, run: Run) -> dict[str, str]:
    """Write each role's view of a protected customer table as a header CSV.

    Files are named ``clients_data_view_<role slug>`` inside the run's folder; a failing export
    raises. Returns the written paths by file name.
    """
    written = {}
    for role in customer_column_policy(protected):
        name = VIEW_PREFIX + role_slug(role)
        written[name] = run.register(name, csv_sink(customer_view(protected, role), run.path(name)), "csv")
    return written


def customer_protection_export(spark: SparkSession, csv_path: str, area_root: str, key: str | bytes) -> DataFrame:
    """Read, protect and export a customer file: the protected file plus one file per role.

    The protected file is written once and the role views are made from it, so personal data is
    stored nowhere but in the exports meant to hold it. All files go into a fresh run folder of
    ``area_root`` and are published together. Any export error fails the job. Returns the
    protected rows as stored.
    """
    customers, _ = read_customer_csv(spark, csv_path)
    protected = protect_customers(customers, key)
    run = OutputArea(spark, area_root).start_run()
    path = csv_sink(protected, run.path(PROTECTED_FILE))
    run.register(PROTECTED_FILE, path, "csv")
    stored, _ = read_customer_csv(spark, path)
    export_role_views(stored, run)
    run.commit()
    return stored
