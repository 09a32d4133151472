"""Customer deliveries in two file formats."""

import math

import pytest

from pedalwise.plans.customer_files import MISSING_TEXTS, read_customer_delivery
from pedalwise.sources.csv import csv_sink

COLUMNS = "id_client string, nom string, prenom string, email string, telephone string, ville string, code_postal string, montant_achat double"


def people(spark):
    # Customers made up for this test, with texts that file formats like to change.
    odd = [" lead", "trail ", 'quo"te', '"all"', "a,b", "back\\slash", "line\nbreak", "cr\r\nlf", "\t", " ", "é", "#x", "nA", " NA", "''", None]
    rows = [(f"C{i}", text, text, text, f"06 12 34 56 7{i % 10}", text, "0750" + str(i % 10), amount)
            for i, text in enumerate([*odd, *MISSING_TEXTS]) for amount in (float(i), None, math.nan)]
    return spark.createDataFrame(rows, COLUMNS)


def test_the_format_of_a_delivery_does_not_matter(spark, scratch_dir):
    customers = people(spark)
    csv_sink(customers, f"{scratch_dir}/csv")
    customers.write.parquet(f"{scratch_dir}/parquet")
    as_csv = read_customer_delivery(spark, f"{scratch_dir}/csv")
    as_parquet = read_customer_delivery(spark, f"{scratch_dir}/parquet", "parquet")
    expected = sorted((tuple(None if v in MISSING_TEXTS or v != v else v for v in r) for r in customers.collect()), key=repr)
    assert sorted(map(tuple, as_parquet.collect()), key=repr) == expected
    assert sorted(map(tuple, as_csv.collect()), key=repr) == expected
    own = read_customer_delivery(spark, f"{scratch_dir}/parquet", "parquet", missing=["é"])
    assert own.where("nom = 'NA'").count() == 3 and own.where("nom = 'é'").count() == 0
    with pytest.raises(ValueError, match="xlsx"):
        read_customer_delivery(spark, scratch_dir, "xlsx")
