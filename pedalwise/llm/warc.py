"""Web archive that stores every distinct payload once.

An archive is a folder with two tables: ``headers``, the exact header text of each WARC record, and
``payloads``, the payload bytes by their SHA-256. Records are put together again by joining the two.
A payload's bytes are checked against their digest on reading, so damage cannot pass unnoticed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.session import checkpoint_root
from pedalwise.sources.tables import table_scan


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", revisit_bytes: int = 1000,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each page to the new archive folder ``path``.

    Of the records with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    id is a response and the others are revisits that refer to it; all other records are responses.
    Null payloads are empty, null urls have no target line, and line breaks in urls become spaces.
    Records with a null id have no record id and are never referred to.
    """
    records = pages.select(
        F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"))
    digests = records.select("id", "url", F.sha2("payload", 256).alias("sha256"), F.sha1("payload").alias("sha1"),
                             F.length("payload").cast("long").alias("n"))
    firsts = digests.where(F.col("n") >= revisit_bytes).groupBy("sha256").agg(F.max("id").alias("response"))
    known = digests.join(firsts, "sha256", "left").withColumn("revisit", F.col("response") != F.col("id"))

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.coalesce("revisit", F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", record_id("id")), F.lit("")), line("WARC-Date", F.lit(captured)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id("response")), line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n")).cast("string")), F.lit("\r\n"))
    known.select(header.alias("header"), "sha256").write.option("compression", "zstd").parquet(posixpath.join(path, "headers"))
    (records.select(F.sha2("payload", 256).alias("sha256"), "payload").dropDuplicates(["sha256"])
     .write.option("compression", "zstd").parquet(posixpath.join(path, "payloads")))


def header_value(name: str) -> F.Column:
    """The value of header line ``name`` of column ``header``, null if it has no such line."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive: ``(header, payload)``, revisits with the payload they refer to.

    Fails if a payload is missing or does not have the digest it is stored under.
    """
    headers = spark.read.schema("header string, sha256 string").parquet(posixpath.join(path, "headers"))
    payloads = spark.read.schema("sha256 string, payload binary").parquet(posixpath.join(path, "payloads"))
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("missing or damaged payload "), F.col("sha256"))).cast("binary"))
    return headers.join(payloads, "sha256", "left").select("header", sound.alias("payload"))


def warc_records(archive: DataFrame) -> DataFrame:
    """Each record of ``read_archive`` as the bytes of a WARC file: header, block and closing lines."""
    block = F.when(header_value("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.select(F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def run_archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages in a new shared folder, read the archive back and describe its records."""
    path = posixpath.join(checkpoint_root(spark), "archives", uuid.uuid4().hex)
    write_archive(table_scan(spark, source, "pages"), path)
    number = lambda name: F.regexp_extract(header_value(name), r"(-?\d+)>$", 1).try_cast("long")
    return read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), header_value("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"))
