"""The command-line entry point finds jobs by name and runs them."""

import os

import pytest

from pedalwise.__main__ import find_runner, main
from pedalwise.plans import dashboard


def test_find_runner():
    assert find_runner("top_cities") is dashboard.run_top_cities
    with pytest.raises(LookupError, match="known jobs"):
        find_runner("no_such_job")


def test_main_writes_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top_cities")
    main(["top_cities", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]
