"""The small operators the layers are built from, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from maltflow.operators import aggregate, clean, quality
from maltflow.session import fresh_folder
from maltflow.sources import files

# Made up for the test: records with NULLs, '' and NaN in the fields that matter.
ROWS = [
    ("1", "micro", "North", "c", 1.0),
    ("2", None, "North", None, float("nan")),
    ("3", "", "", "c", 2.0),
    ("4", "large", None, "c", None),
]
SCHEMA = "id string, brewery_type string, state string, city string, score double"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_row_steps(df):
    assert [r["id"] for r in clean.null_rows(df, "brewery_type").collect()] == ["2"]
    assert sorted(r["id"] for r in clean.require_fields(df, ["state"]).collect()) == ["1", "2", "3"]
    filled = {r["id"]: r["brewery_type"] for r in clean.fill_defaults(df, {"brewery_type": "unknown"}).collect()}
    assert filled == {"1": "micro", "2": "unknown", "3": "", "4": "large"}
    flagged = {r["id"]: r["f"] for r in clean.flag_incomplete(df, ["brewery_type", "state", "city"], "f").collect()}
    assert flagged == {"1": False, "2": True, "3": False, "4": True}
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    stamps = {r["t"].replace(tzinfo=dt.timezone.utc) for r in clean.stamp_ingestion(df, "t", at).collect()}
    assert stamps == {at}
    assert clean.rename_columns(df, {"score": "points"}).columns[-1] == "points"


def test_counts_and_profiles(spark, df):
    assert quality.count_where(df, F.col("state").isNull()).first()[0] == 1
    assert quality.count_where(df.limit(0), F.lit(True)).first()[0] == 0
    profile = {r["field"]: r["null_count"] for r in quality.null_profile(df, ["brewery_type", "state", "city"]).collect()}
    assert profile == {"brewery_type": 1, "state": 1, "city": 1}
    empty = quality.null_profile(df.limit(0), ["brewery_type", "state"]).collect()
    assert sorted((r["field"], r["null_count"]) for r in empty) == [("brewery_type", 0), ("state", 0)]
    alerts = quality.null_alerts(quality.null_profile(df, ["brewery_type", "id"])).collect()
    assert [(r["field"], r["message"]) for r in alerts] == [("brewery_type", "field brewery_type has 1 null values")]


def test_group_sum_and_pivot_rules(spark):
    gold = spark.createDataFrame(
        [("a", "x", 1), ("a", "x", 2), (None, "x", 5), ("b", None, 7)], "state string, t string, n bigint")
    assert sorted(tuple(r) for r in aggregate.group_sum(gold, ["state", "t"], "n").collect()) == [("a", "x", 3)]
    clash = spark.createDataFrame([("a", "total", 1)], "state string, t string, n bigint")
    with pytest.raises(ValueError):
        aggregate.pivot_matrix(clash, "state", "t", "n", reserved=("total",))
    cases = spark.createDataFrame([("a", "X", 1), ("a", "x", 1)], "state string, t string, n bigint")
    with pytest.raises(ValueError):
        aggregate.pivot_matrix(cases, "state", "t", "n")
    dotted = spark.createDataFrame([("a", "a.b", 4)], "state string, t string, n bigint")
    wide = aggregate.pivot_matrix(dotted, "state", "t", "n")
    assert wide.collect()[0]["a.b"] == 4


def test_preview_and_compaction(spark, df):
    assert [r["id"] for r in aggregate.layer_preview(df, ["id"], 2).collect()] == ["1", "2"]
    path = fresh_folder(spark, "compact")
    files.parquet_sink(files.compact_output(df, 2), path)
    assert len(files.data_files(spark, path)) <= 2
    with pytest.raises(Exception):
        files.parquet_sink(df, path)


def test_json_inference_and_scan(spark):
    path = fresh_folder(spark, "json")
    # Made up for the test: one record per line, a field that is NULL everywhere.
    spark.createDataFrame([('{"a": 1, "b": null, "c": [1, 2.5]}',), ('{"a": 2.5, "d": {"z": true}}',)], "value string") \
        .write.text(path)
    schema = files.infer_json_schema(spark, path)
    assert {f.name: f.dataType.simpleString() for f in schema.fields} == {
        "a": "double", "b": "string", "c": "array<double>", "d": "struct<z:boolean>"}
    assert files.json_scan(spark, path, schema).count() == 2
