"""CSV reading and writing with explicit, lossless settings.

Spark's defaults differ from common CSV exports in ways that silently change data: a doubled
quote ("") is not read as an escaped quote unless ``escape='"'``, and the writer trims leading
and trailing blanks unless told not to. The functions here set both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

_READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"}
_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, encoding: str = UTF8, multi_line: bool = False):
    return spark.read.options(**_READ_OPTIONS).option("encoding", encoding).option(
        "multiLine", str(multi_line).lower())


def _require(spark: SparkSession, path: str) -> None:
    """Fail with ``FileNotFoundError`` when nothing exists at ``path``."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


def csv_scan(spark: SparkSession, path: str, infer: bool = True, multi_line: bool = False) -> DataFrame:
    """Read a header CSV; with ``infer`` the column types are inferred from the whole input."""
    return _reader(spark, multi_line=multi_line).option("inferSchema", str(infer).lower()).csv(path)


def csv_scan_columns(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Read only ``columns`` of a header CSV with a known schema (the parser skips the others)."""
    return _reader(spark).schema(schema).csv(path).select(*columns)


def files_by_encoding(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of an input by encoding: UTF-8 where every line is valid UTF-8, else Latin-1.

    One distributed pass over the raw lines; a byte-order mark at the start of a file is
    dropped by the line reader and does not affect the test.
    """
    _require(spark, path)
    lines = spark.read.text(path).groupBy(F.input_file_name().alias("file"))
    found: dict[str, list[str]] = {}
    for row in lines.agg(F.bool_and(F.is_valid_utf8("value")).alias("valid")).collect():
        found.setdefault(UTF8 if row["valid"] else LATIN1, []).append(unquote(row["file"]))
    return found


def read_csv_with_fallback(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
                           multi_line: bool = False) -> tuple[DataFrame, str]:
    """Read a header CSV as text, each file in UTF-8 (BOM dropped) or, if that fails, in Latin-1.

    Every column is read as text, so identifiers and postal codes keep their leading zeros;
    ``types`` casts the named columns that are present (e.g. an amount to double). An empty
    field is NULL; any other text, blanks included, is kept verbatim, with ``multi_line`` also
    across line breaks. Returns the frame and the encodings used, Latin-1 last. Columns that
    some files lack are NULL there. A missing input raises ``FileNotFoundError``.
    """
    files = files_by_encoding(spark, path) or {UTF8: [path]}
    encodings = sorted(files, key=[UTF8, LATIN1].index)
    parts = []
    for encoding in encodings:
        part = _reader(spark, encoding, multi_line).option("inferSchema", "false").csv(
            path if len(files) == 1 else files[encoding])
        first = part.columns[0] if part.columns else ""
        parts.append(part.withColumnRenamed(first, first.lstrip("\ufeff")) if first.startswith("\ufeff") else part)
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    casts = {c: F.col(c).cast(t) for c, t in (types or {}).items() if c in df.columns}
    return (df.withColumns(casts) if casts else df), ", ".join(encodings)


def csv_sink(df: DataFrame, path: str, encoding: str = UTF8, mode: str = "errorifexists") -> str:
    """Write a header CSV (NULL as an empty field, blanks preserved, inner quotes doubled)."""
    df.write.options(**_WRITE_OPTIONS).option("encoding", encoding).mode(mode).csv(path)
    return path
