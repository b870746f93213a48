"""Data-quality checks over Bronze and Silver: profiles, alerts, rule checks, copies."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.functions.columns import non_null_array
from maltflow.functions.text import is_blank, trim_space
from maltflow.sources.tables import CRITICAL_FIELDS, FEED_FIELDS

log = logging.getLogger("maltflow.quality")


def count_where(df: DataFrame, condition) -> DataFrame:
    """Global count of matching rows, 0 on empty input."""
    return df.agg(F.count_if(condition).alias("count"))


def null_counts(fields=CRITICAL_FIELDS) -> list[Column]:
    return [F.count_if(F.isnull(f)).alias(f) for f in fields]


def null_profile(df: DataFrame, fields=CRITICAL_FIELDS) -> DataFrame:
    """Null count of each listed field in one pass: (field, null_count)."""
    fields = list(fields)
    wide = df.agg(*null_counts(fields))
    return wide.unpivot([], fields, "field", "null_count")


def null_alerts(profile: DataFrame, threshold: int = 0) -> DataFrame:
    """Profile rows whose null count exceeds the threshold, with a warning text."""
    return profile.where(F.col("null_count") > threshold).withColumn(
        "message", F.format_string("field %s has %d null values", F.col("field"), F.col("null_count"))
    )


def warn_null_counts(counts: dict, threshold: int = 0, logger: logging.Logger | None = None) -> list[str]:
    """Logs one warning per field whose null count exceeds the threshold."""
    logger = logger or log
    messages = []
    for field, n in counts.items():
        if n is not None and n > threshold:
            msg = f"field {field} has {n} null values"
            logger.warning(msg)
            messages.append(msg)
    return messages


def null_profile_by_run(feed: DataFrame, fields=CRITICAL_FIELDS) -> DataFrame:
    """Null counts of each listed field in every run, with the run's row count."""
    fields = list(fields)
    wide = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), *null_counts(fields))
    return wide.unpivot(["run_id", "rows"], fields, "field", "null_count").select(
        "run_id", "field", "rows", "null_count"
    )


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty strings, exact distinct values, longest text.

    Columns are stacked into (column, value) pairs and counted per value, so
    the distinct counts of all columns come from one shuffle with map-side
    combining, and a very common value costs no more than a rare one."""
    fields = df.schema.fields
    stacked = df.select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
            _as_text(f).alias("value"),
        )
        for i, f in enumerate(fields)
    ])).alias("c")).select("c.*")
    per_value = stacked.groupBy("pos", "column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("pos", "column_name", "is_text").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (trim_space("value") == ""), F.col("n"))), F.lit(0)).alias("empty"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).alias("max_length"),
    )
    # An empty table still gets one row per column.
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "pos int, column_name string"
    )
    return (
        columns.join(profile.drop("is_text"), ["pos", "column_name"], "left")
        .select(
            "column_name",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            F.col("max_length").cast("int").alias("max_length"),
        )
    )


# Record rules, by name, in reporting order.
RECORD_RULES = ["bad_id", "no_state", "no_name", "bad_coordinates", "bad_postal_code"]

# A brewery id: lower-case hexadecimal in groups 8-4-4-4-12.
ID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# A postal code: five digits, optionally '-' and four more.
POSTAL_PATTERN = r"^[0-9]{5}(-[0-9]{4})?$"


def broken_rules(lat="latitude", lon="longitude") -> Column:
    """Names of the record rules a feed row breaks, in rule order."""
    la, lo = F.col(lat), F.col(lon)
    bad_coords = (
        la.isNotNull() & lo.isNotNull()
        & (((la == 0.0) & (lo == 0.0)) | ~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0))
    )
    postal = F.col("postal_code")
    return non_null_array([
        F.when(F.col("id").isNull() | ~F.col("id").rlike(ID_PATTERN), F.lit("bad_id")),
        F.when(is_blank("state"), F.lit("no_state")),
        F.when(is_blank("name"), F.lit("no_name")),
        F.when(bad_coords, F.lit("bad_coordinates")),
        F.when(postal.isNotNull() & ~trim_space(postal).rlike(POSTAL_PATTERN), F.lit("bad_postal_code")),
    ])


def exact_copies(df: DataFrame, name_by=("id", "run_id", "page")) -> DataFrame:
    """Rows that occur more than once (all columns equal, NULL equal to NULL)."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(*name_by, "copies")


def conflicting_contents(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """(id, run_id) pairs delivered with more than one distinct content."""
    fields = list(fields)
    distinct_contents = feed.groupBy("id", "run_id", *[f for f in fields if f != "id"]).agg(
        F.collect_set("page").alias("_pages")
    )
    return (
        distinct_contents.groupBy("id", "run_id")
        .agg(
            F.count(F.lit(1)).alias("contents"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_pages")))).alias("pages"),
        )
        .where(F.col("contents") > 1)
    )
