"""Durations across clock changes and with open-ended trips, and what the customer export leaves behind."""

import os
import warnings

import pytest

from pedalwise.functions.temporal import duration_minutes, rounded_mean_minutes, total_micros
from pedalwise.operators.graph import flow_rank
from pedalwise.plans.customer_files import customer_protection_export, read_customer_csv


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_durations_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trips = spark.sql("""SELECT TIMESTAMP_NTZ '2023-03-26 02:30:00' s, TIMESTAMP_NTZ '2023-03-26 03:10:00' e
                             UNION ALL SELECT TIMESTAMP_NTZ '2023-03-26 01:50:00', TIMESTAMP_NTZ '2023-03-26 02:30:00'""")
        assert [r[0] for r in trips.select(duration_minutes("s", "e")).collect()] == [40.0, 40.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_totals_of_open_ended_trips_do_not_overflow(spark):
    micros = 251_000_000_000_000_000
    total = spark.range(100).selectExpr(f"CAST({micros} AS BIGINT) AS m").agg(total_micros("m").alias("s"))
    assert total.selectExpr("CAST(s AS STRING)").first()[0] == str(100 * micros)
    assert total.selectExpr("s", "100L AS n").select(rounded_mean_minutes("s", "n")).first()[0] == round(micros / 6e7, 2)


def test_unfinished_ranking_fails(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 5), (3, 1, 1), (1, 3, 2)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError):
        flow_rank(spark, edges, relative_error=1e-12, max_iterations=2, check_every=2)


def test_each_file_has_its_own_encoding_and_line_breaks_survive(spark, scratch_dir):
    # Customers made up for this test.
    for name, encoding in (("a.csv", "utf-8"), ("b.csv", "latin-1")):
        with open(os.path.join(scratch_dir, name), "w", encoding=encoding, newline="") as f:
            f.write(f'id_client,nom,ville\n{name},Zoé,"Saint\nÉtienne"\n')
    rows = read_customer_csv(spark, scratch_dir)[0].collect()
    assert sorted((r.id_client, r.nom, r.ville) for r in rows) == [("a.csv", "Zoé", "Saint\nÉtienne"), ("b.csv", "Zoé", "Saint\nÉtienne")]


def test_export_leaves_no_personal_data_elsewhere(spark, scratch_dir):
    source, area = os.path.join(scratch_dir, "in.csv"), os.path.join(scratch_dir, "out")
    with open(source, "w", encoding="utf-8") as f:
        f.write("id_client,nom,prenom,telephone,email,ville,montant_achat\nC1,Quetzalnom,Ana,0612345678,a@b.fr,Lyon,3.5\n")
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)  # no field of this table is absent
        assert customer_protection_export(spark, source, area, "k").count() == 1
    checkpoints = spark.conf.get("spark.checkpoint.dir")
    for folder, _, names in os.walk(checkpoints):
        for name in names:
            with open(os.path.join(folder, name), "rb") as f:
                assert b"Quetzalnom" not in f.read()
