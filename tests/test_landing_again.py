"""Runs that are fetched again, corrected or completed after they were judged."""

import datetime as dt

from maltflow.plans.layers import land_feed_pages, read_bronze, rejected_pages
from maltflow.session import fresh_folder
from maltflow.sources.snapshots import SnapshotTable
from maltflow.streaming.landing import ATTEMPT_SCHEMA, bronze_from_pages

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def attempts(spark, *rows):
    """Made-up page attempts: (page_id, run_id, page, status, body), one a minute by page_id."""
    return spark.createDataFrame(
        [(i, run, page, T0 + dt.timedelta(minutes=i), status, body) for i, run, page, status, body in rows], ATTEMPT_SCHEMA)


def names(bronze):
    return sorted((r.run_id, r.page, r.name) for r in bronze.collect())


FIRST = (1, 1, 1, 200, '[{"name": "a"}]')
FAILED = (2, 1, 2, 503, "busy")
RETRY = (3, 1, 2, 200, '[{"name": "b"}, {"name": "b"}]')
CORRECTED = (4, 1, 1, 200, '[{"name": "c"}]')
OTHER = (5, 2, 1, 200, "[]")


def test_a_run_is_judged_again_when_its_attempts_change(spark):
    table = SnapshotTable(spark, fresh_folder(spark, "again"), "json")
    rejected = rejected_pages(table)
    assert land_feed_pages(attempts(spark, FIRST, FAILED, OTHER), table) == {"landed": [2], "failed": {1: 1}}
    assert land_feed_pages(attempts(spark, FIRST, FAILED, OTHER), table) == {"landed": [2], "failed": {1: 1}}
    assert names(read_bronze(table)) == [] and rejected.versions() == [1]

    assert land_feed_pages(attempts(spark, FIRST, FAILED, RETRY), table)["landed"] == [1]
    assert names(read_bronze(table)) == [(1, 1, "a"), (1, 2, "b"), (1, 2, "b")] and rejected.versions() == []

    corrected = attempts(spark, FIRST, FAILED, RETRY, CORRECTED)
    land_feed_pages(corrected, table)
    folder = table.folder(1)
    assert names(read_bronze(table)) == [(1, 1, "c"), (1, 2, "b"), (1, 2, "b")]
    assert land_feed_pages(corrected, table) == {"landed": [1], "failed": {}} and table.folder(1) == folder

    # A later fetch that fails leaves Bronze as it is, and on demand withdraws the run.
    bad = (6, 1, 1, 200, "[1]")
    assert land_feed_pages(attempts(spark, RETRY, bad), table)["failed"] == {1: 1}
    assert len(names(read_bronze(table))) == 3
    land_feed_pages(attempts(spark, RETRY, bad, (7, 1, 1, 500, None)), table, withdraw=True)
    assert names(read_bronze(table)) == []


def test_a_stream_stopped_inside_a_run_ends_like_the_batch(spark):
    landing, work = fresh_folder(spark, "attempts"), fresh_folder(spark, "stopped")
    seen = []
    for row, expected in [
        (FIRST, [(1, 1, "a")]),
        (FAILED, []),
        (RETRY, [(1, 1, "a"), (1, 2, "b"), (1, 2, "b")]),
        (CORRECTED, [(1, 1, "c"), (1, 2, "b"), (1, 2, "b")]),
    ]:
        seen.append(row)
        attempts(spark, row).write.mode("append").parquet(landing)
        found = names(bronze_from_pages(spark.readStream.schema(ATTEMPT_SCHEMA).parquet(landing), work))
        table = SnapshotTable(spark, fresh_folder(spark, "batch"), "json")
        land_feed_pages(attempts(spark, *seen), table)
        assert found == expected == names(read_bronze(table))
