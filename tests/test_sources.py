"""Reading a paged endpoint on the executors, and payload rows."""

import json
from maltflow.plans.layers import land_feed_pages, read_bronze
from maltflow.session import fresh_folder
from maltflow.sources.rest import rest_source
from maltflow.sources.snapshots import SnapshotTable


def test_paged_endpoint_lands_only_whole_runs(spark, tmp_path):
    # Made up for the test: two pages of records served from files.
    (tmp_path / "page1.json").write_text(json.dumps([{"id": "a", "state": "North"}, {"id": "b", "state": None}]))
    (tmp_path / "page2.json").write_text(json.dumps({"id": "c", "state": "East", "longitude": "1.5"}))
    url = f"file://{tmp_path}/page{{page}}.json"
    pages = rest_source(spark, url, pages=2, run_id=7)
    assert sorted((r["page"], r["http_status"]) for r in pages.collect()) == [(1, 200), (2, 200)]
    table = SnapshotTable(spark, fresh_folder(spark, "rest"), "json")
    assert land_feed_pages(pages, table)["landed"] == [7]
    bronze = read_bronze(table)
    assert sorted((r["id"], r["longitude"]) for r in bronze.collect()) == [("a", None), ("b", None), ("c", 1.5)]
    # A third page that cannot be fetched keeps the whole run out.
    missing = rest_source(spark, url, pages=3, run_id=8)
    assert land_feed_pages(missing, table)["failed"] == {8: 1}
    assert read_bronze(table).count() == 3 and table.versions() == [7]
