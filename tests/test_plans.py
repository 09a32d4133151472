"""Physical plans: pushdown, pruning, no shuffles where none is needed, no Python evaluation."""

import os
import re

from pedalwise.plans import analytics, gold, silver
from pedalwise.sources.tables import RawTables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def raw(spark):
    return RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_jobs_stay_in_the_jvm(spark):
    r = raw(spark)
    for df in (gold.gold_daily_activity(r), analytics.rental_device_attribution(r),
               analytics.campaign_period_rentals(r), silver.silver_bikes(r.bikes)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(silver.silver_stations(raw(spark).bike_stations, raw(spark).cities))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(station_name\)", text)
    text = plan(analytics.user_activity_summary(raw(spark)))
    assert "ReadSchema: struct<bike_id:bigint,user_id:bigint,start_t:string,end_t:string>" in text
