"""Physical plans: filters reach the scan, scans read only needed columns, and no
transform leaves the JVM."""

import pytest

from maltflow.operators.snapshot import active_breweries
from maltflow.plans import history, logs, pages, places, quality, reports
from maltflow.sources.tables import brewery_feed, silver_breweries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    reports.state_type_report, reports.normalized_gold_counts, reports.distinct_cities_per_state,
    quality.column_profile, quality.run_landing_audit, quality.state_spelling_variants,
    quality.website_host_counts, quality.updated_at_parsing, history.brewery_history_versions,
    history.type_transitions, logs.run_log_entries, logs.layer_run_durations, logs.log_error_events,
    pages.feed_run_status, pages.feed_schema_drift_by_run, places.nearby_brewery_pairs,
    places.duplicate_name_city_candidates, places.fuzzy_duplicate_breweries,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_newest_run_filter_reaches_the_scan(spark, sf0001):
    text = plan(active_breweries(brewery_feed(spark, sf0001).select("id", "run_id", "fetched_at", "page", "state")))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in text
    assert "ReadSchema: struct<id:string,state:string,run_id:bigint,page:int,fetched_at:timestamp>" in text


def test_gold_reads_two_columns(spark, sf0001):
    text = plan(silver_breweries(spark, sf0001).groupBy("state", "brewery_type").count())
    assert "ReadSchema: struct<brewery_type:string,state:string>" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_aggregates_combine_map_side(spark, sf0001):
    text = plan(history.brewery_current_state(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_hot_state_is_split_across_writers(spark):
    import os

    from pyspark.sql import functions as F

    from maltflow.session import fresh_folder
    from maltflow.sources.files import partitioned_sink

    # Made up for the test: one state holds a third of the rows.
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("S"), (F.col("id") % 50).cast("string"))).alias("state"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
        path = fresh_folder(spark, "hot-state")
        partitioned_sink(rows, path, "state")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    # Adaptive execution splits the oversized partition holding the hot state.
    hot = [f for f in os.listdir(os.path.join(path.replace("file:", ""), "state=HOT")) if f.endswith(".parquet")]
    assert len(hot) > 1
    assert spark.read.parquet(path).where("state = 'HOT'").count() == 100_000
