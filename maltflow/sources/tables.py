"""Named tables of a brewery lakehouse folder, and their schemas.

A lakehouse folder holds one Parquet table per name, ``<root>/<name>.parquet``:

* ``brewery_feed``      one row per feed record per landed page (Bronze history)
* ``feed_pages``        one row per HTTP request for a feed page
* ``silver_breweries``  the refined table as the last Silver run left it
* ``run_log``           one row per line of the text log the layers append to
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seventeen fields of a feed record, in feed order.
FEED_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street", "updated_at",
]

# Fields that describe a brewery and are compared to detect changes.
TRACKED_FIELDS = FEED_FIELDS[1:16]

# Fields whose absence makes a record incomplete.
CRITICAL_FIELDS = ["brewery_type", "city", "country", "name", "state", "website_url", "address_1", "phone"]

_DOUBLE_FIELDS = {"longitude", "latitude"}

FEED_RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f in _DOUBLE_FIELDS else T.StringType()) for f in FEED_FIELDS]
)

# Landing metadata that follows the record fields in brewery_feed.
LANDING_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BREWERY_FEED_SCHEMA = T.StructType(FEED_RECORD_SCHEMA.fields + LANDING_SCHEMA.fields)

# Extra record fields some feed runs carry.
EXTRA_SCHEMA = T.StructType([
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("rev", T.LongType()),
    ])),
])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the table ``name`` of the lakehouse folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def brewery_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brewery_feed")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")


def silver_breweries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_breweries")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")
