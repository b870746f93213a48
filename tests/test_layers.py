"""Feed pages through Bronze, Silver and Gold, checked against plain Python."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from maltflow.operators.aggregate import group_count, pivot_matrix, row_totals, stacked_series
from maltflow.plans.layers import BRONZE_SCHEMA, PipelineSpec, medallion_pipeline, read_bronze, silver_schema
from maltflow.session import fresh_folder

T0 = dt.datetime(2025, 1, 1, 7, 0, tzinfo=dt.timezone.utc)

# Made up for the test: eight records, with repeats, NULLs, '' and an accent.
GOLDEN = [
    {"id": 1, "name": "A", "brewery_type": "micro", "state": "North", "city": "c", "country": "X", "website_url": "u", "address_1": "a", "phone": "01"},
    {"id": 1, "name": "A", "brewery_type": "micro", "state": "North", "city": "c", "country": "X", "website_url": "u", "address_1": "a", "phone": "01"},
    {"id": 2, "name": "B", "brewery_type": None, "state": "North", "city": "c", "country": "X", "website_url": "u", "address_1": "a", "phone": "02"},
    {"id": 3, "name": "C", "brewery_type": "unknown", "state": "North", "city": "c", "country": "Y", "website_url": "u", "address_1": "a", "phone": "03"},
    {"id": 4, "name": "D", "brewery_type": "large", "state": "North", "city": "c", "country": "X", "website_url": "", "address_1": "a", "phone": "04"},
    {"id": 5, "name": "E", "brewery_type": "large", "state": "São Sul", "city": "c", "country": "X", "website_url": "u", "address_1": "a"},
    {"id": 6, "name": "F", "brewery_type": "micro", "state": "East", "city": "c", "country": "X", "website_url": None, "address_1": "a", "phone": "06"},
    {"id": 7, "name": "G", "brewery_type": "micro", "state": None, "city": "c", "country": "X", "website_url": "u", "address_1": "a", "phone": None},
]


def pages_df(spark, rows):
    """rows: (page_id, run_id, page, seconds after T0, status, body)."""
    data = [(pid, run, page, f"file:///feed?page={page}", T0 + dt.timedelta(seconds=s), status, "application/json", body)
            for pid, run, page, s, status, body in rows]
    return spark.createDataFrame(
        data, "page_id bigint, run_id bigint, page int, url string, requested_at timestamp, http_status int, "
              "content_type string, body string")


def _py_good(status, body):
    if status != 200 or body is None:
        return False
    try:
        v = json.loads(body)
    except ValueError:
        return False
    return isinstance(v, dict) or (isinstance(v, list) and all(isinstance(x, dict) for x in v))


def test_golden_payload_through_the_chain(spark):
    rows = [(1, 1, 1, 0, 200, json.dumps(GOLDEN[:5])), (2, 1, 2, 5, 200, json.dumps(GOLDEN[5:]))]
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    spec = PipelineSpec(root=fresh_folder(spark, "golden"), ingested_at=at)
    gold = medallion_pipeline(spark, spec, pages_df(spark, rows))
    assert sorted(tuple(r) for r in gold.collect()) == sorted([
        ("North", "micro", 2), ("North", "unknown", 2), ("North", "large", 1), ("São Sul", "large", 1), ("East", "micro", 1),
    ])
    silver = spec.table(spark, "silver").read(silver_schema(BRONZE_SCHEMA))
    flagged = sorted(r["id"] for r in silver.where("missing_critical_fields").collect())
    assert silver.count() == 7 and flagged == ["2", "5", "6"]
    assert {r["ingestion_date"].replace(tzinfo=dt.timezone.utc) for r in silver.collect()} == {at}
    logs = os.listdir(spec.log_folder.replace("file:", ""))
    log_text = "".join(open(os.path.join(spec.log_folder.replace("file:", ""), f)).read()
                       for f in logs if f.endswith(".log"))
    for layer in ("BronzeLayer", "SilverLayer", "GoldLayer"):
        assert f"- {layer} - INFO - {layer[:-5].lower()} run started" in log_text
    assert "field phone has 2 null values" in log_text

    cells = group_count(silver.where(F.col("state").isNotNull()))
    seg = {(r["state"], r["brewery_type"]): (r["y_start"], r["y_end"]) for r in stacked_series(cells).collect()}
    assert seg[("North", "large")] == (0, 1) and seg[("North", "micro")] == (1, 3) and seg[("North", "unknown")] == (3, 5)
    wide = pivot_matrix(cells, "state", "brewery_type", "brewery_count", reserved=("total",))
    report = row_totals(wide, ["large", "micro", "unknown"], "total").orderBy(F.desc("total"), "state").collect()
    assert [tuple(r) for r in report] == [
        ("North", 1, 2, 2, 5), ("East", None, 1, None, 1), ("São Sul", 1, None, None, 1),
    ]


def test_edge_values_survive_partitioned_round_trip(spark):
    # Made up for the test: states that are hard to use as folder names.
    states = ["01", "1", "a/b", "x=y", "São Sul", "with space", ""]
    records = [{"id": str(i), "name": "n", "brewery_type": None, "state": s, "city": "c", "country": "X",
                "website_url": "u", "address_1": "a", "phone": None, "tags": ["t"], "meta": {"source": "s", "rev": 3}}
               for i, s in enumerate(states)]
    spec = PipelineSpec(root=fresh_folder(spark, "edges"))
    gold = medallion_pipeline(spark, spec, pages_df(spark, [(1, 1, 1, 0, 200, json.dumps(records))]))
    got = sorted((r["state"] is None, r["state"] or "") for r in gold.collect())
    assert got == sorted([(False, s) for s in states if s] + [(True, "")])
    silver = spec.table(spark, "silver").read(silver_schema(BRONZE_SCHEMA))
    assert all(r["missing_critical_fields"] for r in silver.collect())
    assert {tuple(r["tags"]) for r in silver.collect()} == {("t",)}
    assert os.listdir(spec.log_folder.replace("file:", ""))


def test_distribution_report_orders_and_leaves_cells_missing(spark):
    from maltflow.operators.aggregate import distribution_report

    # Made up for the test: Gold rows with a tie, a NULL state and a sparse cell.
    gold = spark.createDataFrame(
        [("North", "micro", 2), ("North", "large", 1), ("East", "micro", 3), ("West", "large", 3), (None, "micro", 9)],
        "state string, brewery_type string, brewery_count bigint")
    rows = [tuple(r) for r in distribution_report(gold).collect()]
    assert rows == [("East", None, 3, 3), ("North", 1, 2, 3), ("West", 3, None, 3)]
