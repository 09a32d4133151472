"""Column expressions on small, hand-built rows (edge cases included)."""

import datetime as dt
import hashlib
import hmac

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalwise.functions import (
    duration_minutes, fake_name, generalize_location, hash_seed, hmac_sha256, iso_timestamp,
    mask_phone, parse_coordinate, parse_mixed_date, pseudonymize_id, rounded_mean_minutes,
    standardize_category, title_case, to_day,
)
from pedalwise.functions.names import FIRST_NAMES, LAST_NAMES
from pedalwise.functions.temporal import hour_start
from pedalwise.operators.cleaning import birth_year_condition, min_duration_condition


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_bike_type_standardisation(spark):
    values = ["E-bike", "velo ELECTRIQUE", " E-Bike ", "MECANIQUE", "électrique", "vélo-cargo", None, ""]
    got = [r[0] for r in one_column(spark, values).select(standardize_category("v")).collect()]
    assert got == ["Electrique", "Electrique", "Electrique", "Mecanique", "Électrique", "Vélo-Cargo", None, ""]


def test_title_case_starts_words_after_any_separator(spark):
    got = one_column(spark, ["jean-pierre o'neil 3roues", "ÉCOLE  du__vélo"]).select(title_case("v")).collect()
    assert [r[0] for r in got] == ["Jean-Pierre O'Neil 3roues", "École  Du__Vélo"]


def test_mixed_dates(spark):
    values = ["1990-04-03", "03/04/1990", "31/02/1990", "1985/03/12", "inconnu", "", None, "1990-4-3"]
    got = [r[0] for r in one_column(spark, values).select(parse_mixed_date("v")).collect()]
    d = dt.date(1990, 4, 3)
    assert got == [d, d, None, None, None, None, None, None]


def test_birth_year_rule(spark):
    values = ["1990-04-03", "03/04/1990", "1920-12-31", "31/12/1920", "1921-01-01", "inconnu", "", None,
              "1985/03/12", "2150-01-01"]
    got = [r[0] for r in one_column(spark, values).select(birth_year_condition("v")).collect()]
    assert got == [True, True, False, False, True, False, False, False, True, True]


def test_coordinates(spark):
    values = ["45.76", "45,76", "1.2.3", "-", " 45.7", "abc", None, "999", "-4.123456789", "1e5"]
    got = [r[0] for r in one_column(spark, values).select(parse_coordinate("v")).collect()]
    assert [None if g is None else float(g) for g in got] == [
        45.76, None, None, None, None, None, None, 999.0, -4.12345679, None]


def test_iso_timestamps_and_days(spark):
    values = ["2023-01-01 00:22:39", "2023-01-01T00:22:39", "2023-01-01 00:00:00.123456", "2023-01-01",
              "N/A", "", None, "2023-02-30 10:00:00", "01/02/2023", "2023-01-01 00:00:00.1234567"]
    rows = one_column(spark, values).select(iso_timestamp("v"), to_day("v")).collect()
    ts = [r[0] for r in rows]
    assert ts[0] == ts[1] == dt.datetime(2023, 1, 1, 0, 22, 39)
    assert ts[2] == dt.datetime(2023, 1, 1, 0, 0, 0, 123456)
    assert ts[3] == dt.datetime(2023, 1, 1)
    assert ts[4:] == [None] * 6
    assert rows[0][1] == dt.date(2023, 1, 1) and rows[8][1] is None


def test_trip_durations_and_threshold(spark):
    base = dt.datetime(2023, 5, 1, 12, 0, 0)
    pairs = [(base, base + dt.timedelta(seconds=s)) for s in (120, 150, 119.2, 0, -30)] + [(base, None)]
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    rows = df.select(duration_minutes("s", "e"), min_duration_condition("s", "e")).collect()
    assert [r[0] for r in rows[:2]] == [2.0, 2.5] and [r[0] for r in rows[3:]] == [0.0, 0.0, 0.0]
    assert [bool(r[1]) for r in rows] == [True, True, False, False, False, False]


def test_exact_rounded_mean(spark):
    # 120 s and 120.6 s: the mean 2.005 minutes rounds half up to 2.01.
    df = spark.createDataFrame([(240_600_000, 2), (60_300_000, 1), (None, 0)], "s long, n long")
    got = [r[0] for r in df.select(rounded_mean_minutes("s", "n")).collect()]
    assert got[:2] == [2.01, 1.01] and got[2] is None


def test_hour_start_keeps_no_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 26, 2, 59, 59, 999999),)], "t timestamp_ntz")
    row = df.select(hour_start("t").alias("h")).first()
    assert row["h"] == dt.datetime(2023, 3, 26, 2, 0)
    assert df.select(hour_start("t")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_phone_masks(spark):
    values = ["06 12 34 56 78", "+33 (0)6-12", "06 12 34 56 78 poste 12", "7", "n/a", None, "0612", "١٢٣٤"]
    got = [r[0] for r in one_column(spark, values).select(mask_phone("v")).collect()]
    assert got == ["XX XX XX XX 78", "+XX (X)X-12", "XX XX XX XX XX poste 12", "7", "n/a", None, "XX12", "XX٣٤"]


def test_generalised_locations(spark):
    rows = [("01000", "Paris"), ("6900", " lyon"), ("2A004", "Ajaccio"), ("69001 ", "Lyon"), (None, "\t"),
            (None, "Île"), (None, None), ("97411", None)]
    df = spark.createDataFrame(rows, "cp string, city string")
    got = [r[0] for r in df.select(generalize_location(["cp"], ["city"])).collect()]
    assert got == ["01", "REG_L", "REG_A", "REG_L", "REG_INCONNU", "REG_Î", "REG_INCONNU", "97"]


def test_first_non_null_postal_wins_even_if_invalid(spark):
    df = spark.createDataFrame([("ABCDE", "75001", "Paris")], "a string, b string, city string")
    assert df.select(generalize_location(["a", "b"], ["city"])).first()[0] == "REG_P"


def test_keyed_hashes_and_pseudonyms(spark):
    df = one_column(spark, ["é42", "C000000000", None])
    rows = df.select(hmac_sha256("v", "k"), pseudonymize_id("v", "k")).collect()
    assert rows[0][0] == "fa0ee589da00ae1e9751c9d824ee0c797b30b39b5c638819b7084bb71a8a915c"
    assert rows[0][1] == "fa0ee589da00ae1e"
    assert rows[1][1] == "3c17018745a22c9b"
    assert rows[2] == (None, None)


@settings(max_examples=25, deadline=None)
@given(key=st.binary(min_size=1, max_size=150), value=st.text(max_size=40))
def test_hmac_matches_python(spark, key, value):
    expected = hmac.new(key, value.encode("utf-8"), hashlib.sha256).hexdigest()
    got = spark.createDataFrame([(value,)], "v string").select(hmac_sha256("v", key)).first()[0]
    assert got == expected


def test_fake_names_are_consistent(spark):
    df = one_column(spark, ["Martin", "Martin", "MARTIN", None])
    rows = df.select(hash_seed("v"), fake_name("v", "last"), fake_name("v", "first")).collect()
    assert rows[0][0] == 3653664012
    assert rows[0] == rows[1]
    assert rows[0][1] == LAST_NAMES[3653664012 % len(LAST_NAMES)]
    assert rows[0][2] == FIRST_NAMES[3653664012 % len(FIRST_NAMES)]
    assert rows[3] == (None, None, None)


def test_phone_mask_preserves_length(spark):
    values = ["+33 6 12 34 56 78", "0612345678", "tel: 06.12.34.56.78 (bureau)"]
    got = one_column(spark, values).select(F.length(mask_phone("v")), F.length("v")).collect()
    assert all(a == b for a, b in got)
