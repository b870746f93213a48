"""Merges, refreshes, restarts and streams: the table a job leaves behind."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from maltflow.operators.aggregate import group_count
from maltflow.plans import merges
from maltflow.session import fresh_folder
from maltflow.sources.snapshots import LayerDraft, LayerSnapshots, SnapshotTable
from maltflow.sources.tables import brewery_feed, silver_breweries
from maltflow.streaming import jobs

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_build_restarts_without_loss_or_repeats(spark, odd_dir):
    feed = brewery_feed(spark, odd_dir)
    path = fresh_folder(spark, "incremental")
    with pytest.raises(merges.StopAfter):
        merges.build_incrementally(spark, feed, path, stop_after=3)
    # A run written but not recorded, as a job stopped mid-run leaves it.
    runs = sorted(r[0] for r in feed.select("run_id").distinct().collect())
    partial = feed.where(F.col("run_id") == runs[3]).limit(5)
    partial.write.partitionBy("state").parquet(f"{path}/v={runs[3]}_stopped")
    table = merges.build_incrementally(spark, feed, path)
    again = merges.build_incrementally(spark, feed, path)
    cols = [c for c in table.columns if c != "ingestion_date"]
    flag = ("brewery_type IS NULL OR city IS NULL OR country IS NULL OR name IS NULL OR state IS NULL "
            "OR website_url IS NULL OR address_1 IS NULL OR phone IS NULL")
    expected = (
        feed.where(F.col("state").isNotNull())
        .withColumn("missing_critical_fields", F.expr(flag))
        .withColumn("brewery_type", F.coalesce("brewery_type", F.lit("unknown")))
        .withColumn("state", F.when(F.col("state") != "", F.col("state")))
    )
    assert rows_of(table.select(*cols)) == rows_of(expected.select(*cols))
    assert rows_of(again.select(*cols)) == rows_of(table.select(*cols))
    stamps = table.groupBy("run_id").agg(F.count_distinct("ingestion_date").alias("n")).collect()
    assert all(r["n"] == 1 for r in stamps)


def test_upsert_is_idempotent_and_gold_moves_by_difference(spark, odd_dir, monkeypatch):
    lake, feed = LayerSnapshots(spark, fresh_folder(spark, "lake")), brewery_feed(spark, odd_dir)
    draft = lake.draft()
    draft.write("gold", group_count(draft.write("silver", silver_breweries(spark, odd_dir), ["state"])))
    draft.publish()

    def layers():
        return rows_of(lake.read_layer("silver", merges.SILVER_SCHEMA)), rows_of(lake.read_layer("gold", merges.GOLD_SCHEMA))

    before = layers()
    with monkeypatch.context() as stopped:
        # The job stops after both layers are written, before they are committed.
        stopped.setattr(LayerDraft, "publish", lambda draft: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merges.upsert_with_gold(lake, feed, AT)
    assert layers() == before
    first = merges.upsert_with_gold(lake, feed, AT)
    once = layers()
    assert once[1] == rows_of(group_count(lake.read_layer("silver", merges.SILVER_SCHEMA)))
    merges.upsert_with_gold(lake, feed, AT)
    assert layers() == once
    assert first["inserted"] + first["replaced"] == feed.where(
        (F.col("run_id") == feed.agg(F.max("run_id")).first()[0]) & F.col("state").isNotNull()
    ).select("id").distinct().count()


def test_uncommitted_version_is_never_read(spark):
    table = SnapshotTable(spark, fresh_folder(spark, "snap"))
    table.commit(spark.range(3).toDF("x"))
    # A version written without its commit marker, as a failed job leaves it.
    spark.range(10).toDF("x").write.parquet(f"{table.path}/v=2_failed")
    assert table.current_version() == 1 and table.read().count() == 3
    assert table.commit(spark.range(5).toDF("x")) == 2 and table.read().count() == 5
    assert table.commit(spark.range(7).toDF("x"), version=2) == 2 and table.read().count() == 5


def test_full_refresh_drops_absent_states_and_slice_prunes(spark, odd_dir):
    table = SnapshotTable(spark, fresh_folder(spark, "silver-existing"))
    table.commit(silver_breweries(spark, odd_dir), ["state"])
    feed = brewery_feed(spark, odd_dir)
    newest = feed.agg(F.max("run_id")).first()[0]
    counts = merges.full_refresh(table, feed.where(F.col("run_id") == newest), AT)
    new_states = {r[0] if r[0] != "" else None for r in
                  feed.where((F.col("run_id") == newest) & F.col("state").isNotNull()).select("state").distinct().collect()}
    assert {r["state"] for r in counts.collect()} == new_states
    folder = table.folder(table.current_version()).replace("file:", "")
    assert len({d for d in os.listdir(folder) if d.startswith("state=")}) == len(new_states)
    assert {r["state"] for r in table.read(merges.SILVER_SCHEMA).select("state").distinct().collect()} == new_states
    sliced = merges.state_slice(table, "Serra Alta")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "Serra Alta" in plan
    assert sliced.where(F.col("state") != "Serra Alta").count() == 0


def _land_files(spark, df, folder, slices):
    ordered = df.withColumn("_s", F.ntile(slices).over(Window.orderBy("fetched_at")))
    for i in range(1, slices + 1):
        ordered.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)


def test_streams_resume_after_a_stop(spark, odd_dir):
    feed = brewery_feed(spark, odd_dir)
    middle = feed.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first, second = feed.where(F.col("fetched_at") <= middle), feed.where(F.col("fetched_at") > middle)
    landing = fresh_folder(spark, "landing")
    work_counts, work_dedup = fresh_folder(spark, "counts"), fresh_folder(spark, "dedup")

    def stream():
        return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    _land_files(spark, first, landing, 2)
    jobs.state_type_counts(stream(), work_counts)
    jobs.dedup_landings(stream(), work_dedup)
    _land_files(spark, second, landing, 2)
    counts = jobs.state_type_counts(stream(), work_counts)
    dedup = jobs.dedup_landings(stream(), work_dedup)
    expected = (
        feed.where(F.col("state").isNotNull())
        .withColumn("brewery_type", F.coalesce("brewery_type", F.lit("unknown")))
        .groupBy("state", "brewery_type").count()
    )
    assert rows_of(counts) == rows_of(expected)
    assert rows_of(dedup) == rows_of(feed.distinct())


def test_landing_and_upsert_streams_resume_after_a_stop(spark, odd_dir):
    from maltflow.plans.layers import BRONZE_SCHEMA, land_feed_pages, read_bronze
    from maltflow.sources.tables import feed_pages
    from maltflow.streaming.landing import bronze_from_pages

    pages = feed_pages(spark, odd_dir)
    middle = pages.select(F.percentile_approx("requested_at", 0.5)).first()[0]
    landing = fresh_folder(spark, "page-landing")
    work = fresh_folder(spark, "page-stream")

    def stream():
        return spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    def land(df):
        ordered = df.withColumn("_s", F.ntile(2).over(Window.orderBy("requested_at")))
        for i in (1, 2):
            ordered.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(landing)

    land(pages.where(F.col("requested_at") <= middle))
    bronze_from_pages(stream(), work)
    land(pages.where(F.col("requested_at") > middle))
    streamed = bronze_from_pages(stream(), work)
    batch = SnapshotTable(spark, fresh_folder(spark, "page-batch"), "json")
    land_feed_pages(pages, batch)
    assert rows_of(streamed.select(*BRONZE_SCHEMA.fieldNames())) == rows_of(read_bronze(batch))

    feed = brewery_feed(spark, odd_dir)
    middle = feed.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    feed_landing, current_work, silver_work = (fresh_folder(spark, n) for n in ("feed-landing", "current", "silver"))

    def feed_stream():
        return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(feed_landing)

    _land_files(spark, feed.where(F.col("fetched_at") <= middle), feed_landing, 2)
    jobs.current_state_upsert(feed_stream(), current_work, compact_every=3)
    jobs.silver_from_feed(feed_stream(), silver_work)
    _land_files(spark, feed.where(F.col("fetched_at") > middle), feed_landing, 2)
    current = jobs.current_state_upsert(feed_stream(), current_work, compact_every=3)
    silver = jobs.silver_from_feed(feed_stream(), silver_work)
    expected = (
        feed.withColumn("_r", F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("run_id"), F.desc("fetched_at"), F.desc("page"))))
        .where("_r = 1").drop("_r", "page").withColumnRenamed("run_id", "last_run_id")
    )
    assert rows_of(current) == rows_of(expected.select(*current.columns))
    assert silver.count() == feed.where(F.col("state").isNotNull()).count()


def test_dedup_keeps_records_that_arrive_newest_first(spark, tmp_path):
    """Made-up landings: the oldest record arrives last and must not be lost."""
    import datetime as dt

    from maltflow.sources.tables import BREWERY_FEED_SCHEMA
    from maltflow.streaming import jobs

    rows = [(f"b{i}", i, 1, dt.datetime(2025, 12, 1) - dt.timedelta(days=30 * i)) for i in range(4)]
    feed = spark.createDataFrame(rows, "id string, run_id long, page int, fetched_at timestamp")
    full = feed.select(*[
        (feed[f.name] if f.name in feed.columns else jobs.F.lit(None).cast(f.dataType)).alias(f.name) for f in BREWERY_FEED_SCHEMA])
    for run in range(4):
        full.where(jobs.F.col("run_id") == run).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(BREWERY_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    assert jobs.dedup_landings(stream, str(tmp_path / "work")).count() == 4


def test_silver_of_an_empty_feed(spark, tmp_path):
    """Nothing survives when no record has a state; the profile still counts its NULLs."""
    from maltflow.plans import layers
    from maltflow.sources.snapshots import LayerDraft, LayerSnapshots, SnapshotTable

    bronze = spark.createDataFrame([tuple([None] * len(layers.BRONZE_SCHEMA))] * 3, layers.BRONZE_SCHEMA)
    counts = layers.write_silver(bronze, SnapshotTable(spark, str(tmp_path / "silver")))
    assert set(counts.values()) == {3}
    counts = layers.write_silver(bronze.limit(0), SnapshotTable(spark, str(tmp_path / "empty")))
    assert set(counts.values()) == {0}


def test_quarantine_without_broken_records(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from maltflow.operators.quality import broken_rules
    from maltflow.plans.quality import quarantine_records
    from maltflow.sources.tables import brewery_feed

    good = brewery_feed(spark, odd_dir).where("run_id = 202501").where(F.size(broken_rules()) == 0)
    bad, kept = quarantine_records(good, str(tmp_path / "q"))
    assert bad.count() == 0 and kept.count() == good.count() > 0
