"""Continuous ingestion of raw rental files into the Silver rentals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalwise.plans.silver import silver_rentals
from pedalwise.sources.tables import RAW_SCHEMAS


def raw_file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, with ``table``'s raw schema declared."""
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def ingest_rentals(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                   max_files_per_trigger: int = 1) -> None:
    """Process every file present in ``folder`` and append the kept rows to the Silver table.

    The file sink records committed batches in its own log next to the data, and the source
    offsets live in ``checkpoint``, so a restart neither loses nor re-appends a batch. Readers
    of ``table_path`` only see committed files.
    """
    cleaned = silver_rentals(raw_file_stream(spark, folder, "bike_rentals", max_files_per_trigger))
    query = (cleaned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", table_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def silver_rentals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested Silver rentals (only files of committed batches)."""
    return spark.read.parquet(table_path)
