import datetime as dt

from pyspark.sql import functions as F

from orrery.operators import cover, traversal
from orrery.plans import incremental_jobs, kcenter_jobs, text_jobs


def test_appended_store_equals_building_all_days_at_once(spark, sf001):
    got = [(r["center_rank"], r["point_id"]) for r in incremental_jobs.coreset_append_merge(spark, sf001, k=3, z=4).collect()]
    pts = kcenter_jobs.valid_pickups(spark, sf001, ("recorded_at",)).where(F.col("recorded_at").isNotNull())
    pts = pts.withColumn("shard", incremental_jobs.day_shard())
    at_once = traversal.traverse_groups(pts, ["shard"], 3 + 4 + 1)
    sol = cover.solve_coreset(at_once, 3, 4, alpha=2.0)
    assert sorted(got) == [(i, c[0]) for i, c in enumerate(sol.centers)]


def _batch(day, customers):
    # Made-up lines for the test: one product bought by the given customers.
    ts = dt.datetime(2024, 5, 1) + dt.timedelta(days=day)
    return [(f"{day}{c}", "P1", "d", 1, ts + dt.timedelta(minutes=c), 1.0, c, "Italy", ts) for c in customers]


def test_earlier_results_stay_readable(spark, sf001):
    five = text_jobs.retail_report_top(spark, sf001, h=5)
    ten = text_jobs.retail_report_top(spark, sf001, h=10)
    assert (len(five.collect()), len(ten.collect())) == (5, 10)


def test_store_computes_only_new_and_changed_days(spark, tmp_path):
    store = str(tmp_path / "store")
    schema = "point_id bigint, x double, y double, shard int"
    rows = [(i, float(i * i % 17), float(i % 5), i % 3) for i in range(60)]
    incremental_jobs.refresh_day_coresets(store, spark.createDataFrame(rows, schema), 5)
    # A late point for day 1, and a new day 3.
    rows += [(60, 90.0, 90.0, 1), (61, 1.0, 1.0, 3), (62, 4.0, 4.0, 3)]
    points = spark.createDataFrame(rows, schema)
    columns = ["shard", "pick_rank", "point_id", "x", "y", "weight"]
    for _ in range(2):
        stored = incremental_jobs.refresh_day_coresets(store, points, 5)
        assert sorted(map(tuple, stored.select(columns).collect())) == sorted(
            map(tuple, traversal.traverse_groups(points, ["shard"], 5).select(columns).collect())
        )
    runs = {}
    for row in spark.read.parquet(f"{store}/finished").collect():
        runs.setdefault(row["run"], set()).add(row["shard"])
    assert sorted(map(sorted, runs.values())) == [[0, 1, 2], [1, 3]]
