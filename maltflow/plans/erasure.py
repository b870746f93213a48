"""Erasing breweries from every layer of the lake, raw page responses included."""

from __future__ import annotations

import json
import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.operators.aggregate import group_count
from maltflow.operators.pages import accept_repeated_keys, json_value, record_objects
from maltflow.plans.repair import GOLD_RUN_SCHEMA, SILVER_RUN_SCHEMA
from maltflow.sources.snapshots import LayerSnapshots
from maltflow.sources.tables import BREWERY_FEED_SCHEMA

RAW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])
LAYERS = {"raw": RAW_SCHEMA, "bronze": BREWERY_FEED_SCHEMA, "silver": SILVER_RUN_SCHEMA, "gold": GOLD_RUN_SCHEMA}


def last_page_ids(bronze: DataFrame) -> list[str]:
    """The breweries on the last page of the newest run."""
    last = bronze.agg(F.max(F.struct("run_id", "page")).alias("at")).first()["at"]
    if last is None:
        return []
    on_page = bronze.where((F.col("run_id") == last["run_id"]) & (F.col("page") == last["page"]))
    return sorted(r["id"] for r in on_page.where("id IS NOT NULL").select("id").distinct().collect())


def cut_records(body: str, ids: set[str]) -> str:
    """A JSON array of objects, or one object, without those that have one of the ids.

    The other objects keep their text to the letter."""
    decoder, gap = json.JSONDecoder(parse_int=str), re.compile(r"[\s,]*")
    place = gap.match(body).end()
    place += body[place] == "["
    left = []
    while (place := gap.match(body, place).end()) < len(body) and body[place] != "]":
        record, end = decoder.raw_decode(body, place)
        if record.get("id") not in ids:
            left.append(body[place:end])
        place = end
    return f"[{','.join(left)}]"


def erase_from_bodies(pages: DataFrame, ids: list[str]) -> DataFrame:
    """Page responses without the record objects that have one of the ids.

    Only bodies with such a record are rewritten, by Python, as Spark's JSON functions
    would change how the other records are written.  A body that holds no records but
    names an id becomes NULL."""
    accept_repeated_keys(pages)
    body, erased = F.col("body"), F.array(*[F.lit(i) for i in ids]).cast("array<string>")
    named = F.coalesce(F.exists(erased, lambda i: F.contains(body, i)), F.lit(False))
    hit = F.exists("_records", lambda r: F.coalesce(
        F.array_contains(erased, F.try_variant_get(r, "$.id", "string")), F.lit(False)))

    @F.pandas_udf("string")
    def cut(bodies: pd.Series) -> pd.Series:
        gone = set(ids)
        return bodies.map(lambda b: cut_records(b, gone), na_action="ignore")

    held = pages.withColumn("_records", record_objects(json_value(body))).withColumn("_hit", hit).drop("_records")
    return held.withColumn(
        "body", F.when(F.col("_hit"), cut(F.when(F.col("_hit"), body))).when(F.col("_hit").isNotNull() | ~named, body)
    ).drop("_hit")


def held_per_run(layer: str, rows: DataFrame) -> DataFrame:
    """(run_id, held): records in raw bodies, rows of Bronze and Silver, or breweries counted in Gold."""
    held = {
        "raw": F.sum(F.coalesce(F.when(F.col("_records").isNotNull(), F.size("_records")), F.lit(0))),
        "gold": F.sum("brewery_count"),
    }.get(layer, F.count(F.lit(1)))
    if layer == "raw":
        rows = rows.select("run_id", record_objects(json_value(F.col("body"))).alias("_records"))
    return rows.groupBy("run_id").agg(held.cast("bigint").alias("held"))


def erase_breweries(lake: LayerSnapshots, ids: list[str] | None = None) -> DataFrame:
    """Writes all four layers without the given breweries and commits them together.

    Returns (layer, run_id, before, after), counted on the stored tables.  Gold is
    counted anew only for runs that lose Silver rows.  The ids default to those on the
    last page of the newest run.  Earlier versions of the lake still hold the erased
    rows until their folders are removed from storage."""
    old = {name: lake.read_layer(name, schema) for name, schema in LAYERS.items()}
    accept_repeated_keys(old["raw"])
    ids = last_page_ids(old["bronze"]) if ids is None else sorted(set(ids))
    gone = F.coalesce(F.col("id").isin(ids), F.lit(False))
    draft = lake.draft()
    new = {
        "raw": draft.write("raw", erase_from_bodies(old["raw"], ids)),
        "bronze": draft.write("bronze", old["bronze"].where(~gone)),
        "silver": draft.write("silver", old["silver"].where(~gone)),
    }
    touched = old["silver"].where(gone).select("run_id").distinct()
    recounted = group_count(new["silver"].join(touched, "run_id", "semi"), ["run_id", "state", "brewery_type"])
    new["gold"] = draft.write("gold", old["gold"].join(touched, "run_id", "anti").unionByName(recounted))
    draft.publish()

    def compared(layer: str) -> DataFrame:
        before, after = (held_per_run(layer, side[layer]).withColumnRenamed("held", name)
                         for side, name in ((old, "before"), (new, "after")))
        return before.join(after, "run_id", "full").select(
            F.lit(layer).alias("layer"), "run_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after")])

    return reduce(DataFrame.unionByName, [compared(layer) for layer in LAYERS])
