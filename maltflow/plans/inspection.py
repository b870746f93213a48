"""Looking into stored Silver: a fair sample of it, and everything about a few breweries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltflow.session import fresh_folder
from maltflow.sources.tables import brewery_feed, read_table, silver_breweries


def fair_sample(rows: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``k`` rows of every key value, or all it has, chosen by the smallest hashes of seed and row.

    Which rows these are depends on the seed and the rows alone, not on their order
    or partitions, and each is as likely as any other.  Every task keeps only its
    own k smallest per key before the shuffle.  Adds ``<key>_rows``."""
    parts = [x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]
    order = Window.partitionBy(key).orderBy(F.xxhash64(F.lit(seed), *parts), *rows.columns)
    chosen = rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(f"{key}_rows"))
    return chosen.join(sizes, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def silver_fair_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 1) -> DataFrame:
    """The same number of randomly chosen Silver rows from every state."""
    return fair_sample(silver_breweries(spark, root), "state", k, seed)


def store_by_id(silver: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Writes Silver so that rows of an id are found without reading the rest.

    Files cover ranges of ids and are sorted by id, so their row groups have
    narrow ranges, and a Bloom filter tells which of these hold an id at all."""
    silver.repartitionByRange("id").sortWithinPartitions("id").write.mode("errorifexists").options(**{
        "parquet.bloom.filter.enabled#id": "true", "parquet.block.size": str(row_group_bytes)}).parquet(path)


def rows_of(silver: DataFrame, ids: list[str]) -> DataFrame:
    """Every row of the given ids, which are few; the filter reaches the row groups of the files."""
    return silver.where(F.col("id").isin(sorted(set(ids))))


def silver_rows_by_id(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """All stored Silver rows of some breweries, by default those on the last page of the newest run."""
    if ids is None:
        feed = brewery_feed(spark, root)
        last = feed.agg(F.max(F.struct("run_id", "page")).alias("at")).select("at.*").first()
        # One page of the feed, a few dozen ids.
        on_page = (F.col("run_id") == F.lit(last["run_id"])) & (F.col("page") == F.lit(last["page"]))
        ids = [r[0] for r in feed.where(on_page).select("id").distinct().collect()]
    path = fresh_folder(spark, "silver-by-id")
    silver = read_table(spark, root, "silver_runs")
    store_by_id(silver, path)
    return rows_of(spark.read.schema(silver.schema).parquet(path), ids)


SILVER_ROWS_BY_ID_SQL = """
SELECT * FROM silver_runs WHERE id IN (
  SELECT id FROM brewery_feed WHERE (run_id, page) = (SELECT (run_id, page) FROM brewery_feed ORDER BY run_id DESC, page DESC LIMIT 1))
"""
