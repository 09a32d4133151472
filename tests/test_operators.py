"""Operators checked against brute-force versions on small generated rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalwise.operators.access import role_columns, role_rows, role_tables
from pedalwise.operators.aggregation import distinct_on, with_grand_total
from pedalwise.operators.asof import asof_lookup, latest_first
from pedalwise.operators.cleaning import select_by_type
from pedalwise.operators.graph import flow_rank
from pedalwise.operators.ordering import top_k, top_k_per_group


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2023, 1, 1)
    events = [(i, rng.choice([1, 2, 3, None]), base + dt.timedelta(minutes=rng.randint(0, 3000)))
              for i in range(300)]
    records = [(rng.choice([1, 2, 3, None]), base + dt.timedelta(minutes=rng.randint(0, 3000)),
                rng.choice([10, 11, None]), rng.choice(["a", "b"])) for _ in range(200)]
    # Exact ties on time between a record and an event, and between two records.
    records += [(1, events[0][2], 5, "z"), (1, events[0][2], 4, "y")]
    ev = spark.createDataFrame(events, "id long, k long, t timestamp_ntz")
    rec = spark.createDataFrame(records, "k long, t timestamp_ntz, sid long, dev string")
    rank = latest_first("t", F.col("sid").isNull().alias("n"), F.col("sid").alias("sid"), F.col("dev").alias("dev"))
    got = {r["id"]: (r["sid"], r["dev"]) for r in asof_lookup(ev, rec, "k", "t", "t", rank)
           .select("id", F.col("_best.sid").alias("sid"), F.col("_best.dev").alias("dev")).collect()}
    for i, k, t in events:
        cands = [r for r in records if k is not None and r[0] == k and r[1] <= t]
        cands.sort(key=lambda r: (-r[1].timestamp(), r[2] is None, r[2] or 0, r[3]))
        want = (cands[0][2], cands[0][3]) if cands else (None, None)
        assert got[i] == want, (i, k, t)


def test_flow_rank_matches_linear_solve(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0), (1, 1, 1.0), (5, 2, 4.0)]  # 4 is dangling
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r["node"]: r["rank"] for r in flow_rank(spark, df).collect()}
    nodes = sorted(got)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    p = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(n, 1.0 / n) for i in range(n)])
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    for v in nodes:
        assert abs(got[v] - exact[idx[v]]) / exact[idx[v]] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-6


def test_distinct_on_keeps_first_by_order(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 1, 2), ("a", None, 3), ("b", None, 4)], "k string, o long, v long")
    got = sorted((r.k, r.v) for r in distinct_on(df, ["k"], [F.asc_nulls_last("o")]).collect())
    assert got == [("a", 2), ("b", 4)]


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([(c, s, n) for c in ("x", "y") for s, n in [("s1", 5), ("s2", 5), ("s3", 9), (None, 9)]],
                               "c string, s string, n long")
    order = [F.desc("n"), F.asc_nulls_last("s")]
    assert [r.s for r in top_k(df.where("c = 'x'"), order, 3).orderBy("rank").collect()] == ["s3", None, "s1"]
    per = top_k_per_group(df, ["c"], order, 2, salt_buckets=3)
    assert sorted((r.c, r.rank, r.s) for r in per.collect()) == [("x", 1, "s3"), ("x", 2, None), ("y", 1, "s3"), ("y", 2, None)]


def test_grand_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    assert sorted((r.k, r.grand_total) for r in with_grand_total(df, "n").collect()) == [("a", 4), ("b", 4)]


def test_access_policies(spark):
    df = spark.createDataFrame([("Lyon", 1), ("lyon", 2), (None, 3)], "city_name string, x long")
    policy = {"a": ["x", "missing"], "all": None}
    assert role_columns(df, "a", policy).columns == ["x"]
    assert role_columns(df, "all", policy).columns == ["city_name", "x"]
    with pytest.raises(ValueError, match="known roles"):
        role_columns(df, "nobody", policy)
    rules = {("t", "lyon"): "city_name = 'Lyon'", ("t", "everyone"): "true"}
    assert role_rows(df, "lyon", "t", rules).count() == 1
    assert role_rows(df, "everyone", "t", rules).count() == 3
    assert role_rows(df, "stranger", "t", rules).count() == 0
    grants = {"lyon": ("t",)}
    assert role_tables({"t": df, "raw": df}, "lyon", ["t"], grants, rules)["t"].count() == 1
    with pytest.raises(PermissionError):
        role_tables({"t": df, "raw": df}, "lyon", ["t", "raw"], grants, rules)


def test_select_by_type(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), "x", 2.0)], "i long, d date, s string, f double")
    assert select_by_type(df) == ("d", "i")
    with pytest.raises(ValueError):
        select_by_type(df.select("s"))


def test_group_avg_rounded_half_up(spark):
    from pedalwise.operators.aggregation import group_avg_rounded

    df = spark.createDataFrame([("a", 1.0), ("a", 1.01), ("b", -1.005), ("c", None)], "k string, v double")
    got = {r.k: r.average for r in group_avg_rounded(df, ["k"], "v").collect()}
    assert got == {"a": 1.01, "b": -1.01, "c": None}


def test_cleaning_and_join_building_blocks(spark):
    from pedalwise.operators.aggregation import group_count, group_count_distinct
    from pedalwise.operators.cleaning import fill_defaults, filter_pattern, project_rename, require_not_null
    from pedalwise.operators.joins import drop_orphans
    from pedalwise.operators.ordering import preview, sort_rows

    child = spark.createDataFrame([(1, "a", 1.0), (2, None, float("nan")), (None, "c", None), (9, "", 2.0)],
                                  "k long, s string, x double")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    assert sorted(r.k for r in drop_orphans(child, parent, "k").collect()) == [1, 2]   # no duplicates, no NULL
    assert [r.k for r in require_not_null(child, ["x"]).orderBy("k").collect()] == [1, 2, 9]  # NaN kept
    filled = fill_defaults(child, {"s": "none", "x": 0})
    assert sorted((r.k, r.s, r.x) for r in filled.where("k = 9 OR k IS NULL").collect()
                  if r.k is not None) == [(9, "", 2.0)]
    assert filled.where("k IS NULL").first().x == 0.0 and filled.schema["x"].dataType.typeName() == "double"
    assert [r.s for r in filter_pattern(child, "s", r"^[ac]\z").orderBy("s").collect()] == ["a", "c"]
    assert project_rename(child, [("k", "id"), (F.col("s"), "label")]).columns == ["id", "label"]
    counts = {r.s: r["count"] for r in group_count(child, ["s"]).collect()}
    assert counts[None] == 1 and counts[""] == 1
    assert group_count_distinct(child, [], "s").first()[0] == 3
    assert [r.k for r in sort_rows(child, ["k"]).collect()] == [1, 2, 9, None]
    assert [r.k for r in preview(child, 2, ["k"]).collect()] == [1, 2]


def test_connected_groups_follow_long_chains(spark):
    from pedalwise.operators.graph import connected_groups

    chain = [(i, i + 1) for i in range(100, 160)] + [(-5, 130), (7, 8), (9, 8), (3, 3)]
    groups = {r.id: r.first for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert groups == {**{i: -5 for i in range(100, 161)}, -5: -5, 7: 7, 8: 7, 9: 7, 3: 3}
