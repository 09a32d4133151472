"""Reading and writing: CSV encodings, Parquet codecs, footprints and published output areas."""

import os

import pytest
from pyspark.sql import functions as F

from pedalwise.sources.csv import LATIN1, UTF8, csv_sink, read_csv_with_fallback
from pedalwise.sources.layers import OutputArea, materialize_layer
from pedalwise.sources.parquet import csv_to_parquet, parquet_scan_columns, storage_footprint


def write_bytes(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_encoding_fallback(spark, scratch_dir):
    # Made-up customer rows, encoded three ways.
    text = 'id_client,nom,code_postal,montant_achat\nC01,"Lefèvre ""Jo""",01000,1.5\n,  ,,\n'
    utf8 = write_bytes(os.path.join(scratch_dir, "u"), "a.csv", text.encode("utf-8"))
    bom = write_bytes(os.path.join(scratch_dir, "b"), "a.csv", b"\xef\xbb\xbf" + text.encode("utf-8"))
    latin = write_bytes(os.path.join(scratch_dir, "l"), "a.csv", text.encode("latin-1"))
    for path, encoding in [(utf8, UTF8), (bom, UTF8), (latin, LATIN1)]:
        df, used = read_csv_with_fallback(spark, path, {"montant_achat": "double"})
        assert used == encoding
        assert df.columns == ["id_client", "nom", "code_postal", "montant_achat"]
        rows = df.collect()
        assert tuple(rows[0]) == ("C01", 'Lefèvre "Jo"', "01000", 1.5)
        assert tuple(rows[1]) == (None, "  ", None, None)
    with pytest.raises(FileNotFoundError):
        read_csv_with_fallback(spark, os.path.join(scratch_dir, "absent.csv"))


def test_csv_round_trip_keeps_blanks_and_quotes(spark, scratch_dir):
    df = spark.createDataFrame([(" a ", 'x"y'), ("\t", None)], "s string, t string")
    path = csv_sink(df, os.path.join(scratch_dir, "out"))
    back, _ = read_csv_with_fallback(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted([(" a ", 'x"y'), ("\t", None)])


def test_parquet_codecs_and_footprint(spark, scratch_dir):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("s"))
    csv_path = csv_sink(df, os.path.join(scratch_dir, "csv"))
    paths = {c: csv_to_parquet(df, os.path.join(scratch_dir, c), c) for c in ("none", "snappy", "zstd")}
    pruned = parquet_scan_columns(spark, paths["zstd"], ["s"])
    assert "ReadSchema: struct<s:string>" in pruned._jdf.queryExecution().executedPlan().toString()
    fp = {r.dataset: r for r in storage_footprint(
        spark, {"csv": (csv_path, "*.csv"), **{c: (p, "*.parquet") for c, p in paths.items()}}, "csv").collect()}
    sizes = {name: sum(os.path.getsize(os.path.join(root, f)) for root, _, files in os.walk(folder)
                       for f in files if f.endswith(glob[1:]) and not f.startswith("."))
             for name, (folder, glob) in {"csv": (csv_path, "*.csv"), "zstd": (paths["zstd"], "*.parquet")}.items()}
    assert fp["csv"].size_mb == sizes["csv"] / 1e6 and fp["csv"].reduction_pct == 0.0
    assert abs(fp["zstd"].reduction_pct - (1 - sizes["zstd"] / sizes["csv"]) * 100) < 1e-9


def test_output_area_publishes_whole_runs(spark, scratch_dir):
    root = os.path.join(scratch_dir, "area")
    a = spark.range(3).toDF("x")
    first = {r.table_name: r.row_count for r in materialize_layer(spark, root, {"t1": a, "t2": a}).collect()}
    assert first == {"t1": 3, "t2": 3}
    area = OutputArea(spark, root)
    interrupted = area.start_run()
    interrupted.write("t1", spark.range(10).toDF("x"))      # never committed
    assert area.read("t1").count() == 3
    materialize_layer(spark, root, {"t1": spark.range(5).toDF("x")})
    published = {r.table_name: r.row_count for r in area.committed().collect()}
    assert published == {"t1": 5}                          # t2 is no longer published
    assert area.read("t1").count() == 5


def test_conversion_job(spark, scratch_dir):
    from pedalwise.plans.conversion import convert_and_compare

    df = spark.range(3000).select(F.col("id").alias("n"), F.concat(F.lit("row "), F.col("id")).alias("label"),
                                  (F.col("id") / 7).alias("ratio"))
    csv_path = csv_sink(df, os.path.join(scratch_dir, "source_csv"))
    rows = {r.dataset: r for r in convert_and_compare(spark, csv_path, os.path.join(scratch_dir, "converted")).collect()}
    assert set(rows) == {"csv", "parquet_none", "parquet_snappy", "parquet_zstd"}
    assert all(r.row_count == 3000 for r in rows.values())
    base = rows["csv"].size_mb
    for r in rows.values():
        assert abs(r.reduction_pct - (1 - r.size_mb / base) * 100) < 1e-9
    assert rows["csv"].reduction_pct == 0.0


def test_customer_export_round_trip(spark, scratch_dir):
    from pedalwise.plans.customer_files import customer_protection_export
    from pedalwise.sources.layers import OutputArea

    # Made-up customer rows for the test, written as a Latin-1 export.
    text = ("id_client,nom,prenom,email,telephone,ville,code_postal,montant_achat\n"
            "C001,Lefèvre,Zoé,zoe@example.org,06 11 22 33 44,Lyon,69001,12.5\n"
            "C002,,,,n/a,\t,,\n")
    src = write_bytes(os.path.join(scratch_dir, "in"), "clients.csv", text.encode("latin-1"))
    area = os.path.join(scratch_dir, "exports")
    protected = customer_protection_export(spark, src, area, "k")
    assert protected.count() == 2 and protected.columns[-6:] == [
        "nom_masque", "prenom_masque", "telephone_masque", "ville_generalisee", "id_client_pseudo", "email_hash"]
    published = {r.table_name: r for r in OutputArea(spark, area).committed().collect()}
    expected = {
        "clients_data_view_Analyste_Marketing": ["id_client_pseudo", "montant_achat", "ville_generalisee"],
        "clients_data_view_Support_Client_N1": ["id_client_pseudo", "nom_masque", "prenom_masque",
                                                "telephone_masque", "montant_achat"],
        "clients_data_view_Admin_Securite": protected.columns,
    }
    for name, columns in expected.items():
        back, _ = read_csv_with_fallback(spark, published[name].path)
        assert back.columns == columns and back.count() == 2
    first = protected.where("id_client = 'C001'").first()
    assert first.nom == "Lefèvre" and first.telephone_masque == "XX XX XX XX 44" and first.ville_generalisee == "69"
    with pytest.raises(FileNotFoundError):
        customer_protection_export(spark, os.path.join(scratch_dir, "missing.csv"), area, "k")
