"""Refreshing, repairing and reading stored layers: stops, damage, unreadable lines, lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from maltflow.plans import inspection, refresh, repair
from maltflow.plans.layers import GOLD_SCHEMA
from maltflow.session import fresh_folder
from maltflow.sources.files import json_scan
from maltflow.sources.snapshots import LayerDraft, LayerSnapshots, SnapshotTable
from maltflow.sources.tables import brewery_feed, silver_breweries
from maltflow.streaming.status import run_decisions

# Made-up responses of two runs; the second run's last page is cut short at first.
PAGES = [
    (1, 1, 1, 0, 200, '[{"id": "a", "state": "North", "state": "South"}, {"id": "b", "state": ""}]'),
    (2, 2, 1, 1, 200, '{"id": "a", "state": "East", "brewery_type": "micro"}'),
    (3, 2, 2, 2, 200, '[{"id": "c", "sta'),
    (4, 2, 2, 3, 200, '[{"id": "c", "state": "East"}]'),
]


def pages(spark, rows):
    table = [(i, run, page, dt.datetime(2025, 1, 1 + day, tzinfo=dt.timezone.utc), status, body) for i, run, page, day, status, body in rows]
    return spark.createDataFrame(table, "page_id long, run_id long, page int, requested_at timestamp, http_status int, body string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_stopped_refresh_leaves_all_layers_as_they_were(spark, monkeypatch):
    lake = LayerSnapshots(spark, fresh_folder(spark, "lake"), json_layers=["bronze"])
    assert refresh.refresh_from_pages(lake, pages(spark, PAGES[:3])) == [1]  # a bad page keeps its run out

    def gold():
        return rows_of(lake.read_layer("gold", GOLD_SCHEMA))

    assert gold() == [("South", "unknown", 1), (None, "unknown", 1)]
    write = LayerDraft.write
    for stop_at in ("silver", "gold"):
        with monkeypatch.context() as stopped:
            stopped.setattr(LayerDraft, "write", lambda draft, name, *rest: 1 / 0 if name == stop_at else write(draft, name, *rest))
            with pytest.raises(ZeroDivisionError):
                refresh.refresh_from_pages(lake, pages(spark, PAGES[1:]))
        assert gold() == [("South", "unknown", 1), (None, "unknown", 1)]
    assert refresh.refresh_from_pages(lake, pages(spark, PAGES)) == [1, 2]
    assert gold() == [("East", "micro", 1), ("East", "unknown", 1)]


def test_repair_writes_only_damaged_runs(spark, odd_dir):
    bronze = brewery_feed(spark, odd_dir)
    silver, gold = (SnapshotTable(spark, fresh_folder(spark, name)) for name in ("silver", "gold"))
    first = repair.repair_layers(bronze, silver, gold)  # nothing is stored yet
    assert first.where("not gold_replaced").isEmpty()
    runs = silver.versions()
    folders = {run: silver.folder(run) for run in runs}
    damaged = silver.read(repair.SILVER_RUN_SCHEMA, runs[2])
    silver.commit_each(damaged.limit(3).unionByName(damaged.limit(3)), "run_id")
    gold.withdraw(runs[4])
    after = repair.repair_layers(bronze, silver, gold)
    assert {r[0] for r in after.where("silver_replaced").select("run_id").distinct().collect()} == {runs[2]}
    assert {r[0] for r in after.where("gold_replaced").select("run_id").distinct().collect()} == {runs[4]}
    assert all(silver.folder(run) == folders[run] for run in runs if run != runs[2])
    folders = {run: (silver.folder(run), gold.folder(run)) for run in runs}
    again = repair.repair_layers(bronze, silver, gold)
    assert again.where("silver_replaced or gold_replaced").isEmpty()
    assert {run: (silver.folder(run), gold.folder(run)) for run in runs} == folders
    assert rows_of(again.drop("silver_replaced", "gold_replaced")) == rows_of(first.drop("silver_replaced", "gold_replaced"))


def test_run_decisions_in_any_order_and_after_a_restart(spark):
    expected = [(1, True, []), (2, True, [])]
    for order in ([0, 1, 2, 3], [3, 2, 1, 0]):
        folder, work = fresh_folder(spark, "attempts"), fresh_folder(spark, "status")
        for stop, part in enumerate((order[:3], order[3:])):
            pages(spark, [PAGES[i] for i in part]).coalesce(1).write.mode("append").parquet(folder)
            stream = spark.readStream.schema(pages(spark, PAGES).schema).parquet(folder)
            found = rows_of(run_decisions(stream, work))
            if not stop and order[0] == 0:
                assert found == [(1, True, []), (2, False, [2])]
        assert found == expected


def test_fair_samples(spark, odd_dir):
    silver = silver_breweries(spark, odd_dir)
    sample = inspection.fair_sample(silver, "state", 5, seed=3)
    again = inspection.fair_sample(silver.repartition(7).orderBy(F.desc("id")), "state", 5, seed=3)
    assert rows_of(sample) == rows_of(again)
    sizes = {r[0]: r[1] for r in silver.groupBy("state").count().collect()}
    assert {r[0]: (r[1], r[2]) for r in sample.groupBy("state").agg(F.count(F.lit(1)), F.max("state_rows")).collect()} == {
        state: (min(n, 5), n) for state, n in sizes.items()}
    # Over many seeds every row is chosen about equally often.
    rows = spark.range(40).selectExpr("id", "1 as state")
    chosen = [r.id for seed in range(60) for r in inspection.fair_sample(rows, "state", 10, seed).collect()]
    assert len(chosen) == 600 and all(2 <= chosen.count(i) <= 32 for i in range(40))


def test_lookups_skip_most_row_groups(spark):
    path = fresh_folder(spark, "by-id")
    rows = spark.range(400_000).selectExpr("sha2(cast(id % 100000 as string), 256) as id", "id as n")
    inspection.store_by_id(rows, path, row_group_bytes=1 << 20)
    stored = spark.read.parquet(path)
    wanted = [r[0] for r in rows.where("n in (5, 77)").select("id").collect()]
    found = inspection.rows_of(stored, [*wanted, "absent"])
    assert found.count() == 8

    def rows_read(df):
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan()
        df.collect()
        scan = [p for p in (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size()))][0]
        return scan.metrics().get("numOutputRows").get().value()

    assert rows_read(found) < 200_000
