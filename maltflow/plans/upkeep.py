"""Jobs that keep the stored layers in order: comparing them and rewriting their files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.operators.clean import blank_to_null
from maltflow.session import fresh_folder
from maltflow.sources.files import parquet_scan
from maltflow.sources.tables import brewery_feed, read_table, silver_breweries
from maltflow.plans.merges import SILVER_SCHEMA


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every feed run in stored Bronze, Silver and Gold, and whether they disagree.

    Each layer is counted per run as it is stored; only the counts are brought together."""
    names = ["bronze_rows", "rows_without_state", "silver_rows", "gold_total"]

    def counted(layer: DataFrame, **counts: Column) -> DataFrame:
        return layer.groupBy("run_id").agg(*[
            F.coalesce(counts.get(n, F.sum(F.lit(0))), F.lit(0)).cast("long").alias(n) for n in names])

    every = F.count(F.lit(1))
    layers = (
        counted(brewery_feed(spark, root), bronze_rows=every, rows_without_state=F.count_if(F.col("state").isNull()))
        .unionByName(counted(read_table(spark, root, "silver_runs"), silver_rows=every))
        .unionByName(counted(read_table(spark, root, "gold_runs"), gold_total=F.sum("brewery_count")))
    )
    expected = F.col("bronze_rows") - F.col("rows_without_state")
    return layers.groupBy("run_id").agg(*[F.sum(n).alias(n) for n in names]).withColumn(
        "disagrees", (expected != F.col("silver_rows")) | (expected != F.col("gold_total")))


LAYER_RECONCILIATION_SQL = """
WITH b AS (SELECT run_id, count(*) AS n, count(*) - count(state) AS stateless FROM brewery_feed GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n FROM silver_runs GROUP BY run_id),
g AS (SELECT run_id, sum(brewery_count) AS n FROM gold_runs GROUP BY run_id),
runs AS (SELECT run_id FROM b UNION SELECT run_id FROM s UNION SELECT run_id FROM g)
SELECT run_id, CAST(coalesce(b.n, 0) AS BIGINT) AS bronze_rows,
       CAST(coalesce(b.stateless, 0) AS BIGINT) AS rows_without_state,
       CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows, CAST(coalesce(g.n, 0) AS BIGINT) AS gold_total,
       NOT (coalesce(b.n, 0) - coalesce(b.stateless, 0) = coalesce(s.n, 0) AND coalesce(s.n, 0) = coalesce(g.n, 0)) AS disagrees
FROM runs LEFT JOIN b USING (run_id) LEFT JOIN s USING (run_id) LEFT JOIN g USING (run_id)
"""


def compact_by_state(silver: DataFrame, path: str, file_rows: int) -> DataFrame:
    """Writes Silver to the new folder ``path`` with at most ``file_rows`` rows a file, and reads it back.

    A state that fits into one file gets one; a larger one is dealt over as many
    tasks as it needs files, so no task holds a whole large state."""
    rows = silver.withColumn("state", blank_to_null("state")).select(*SILVER_SCHEMA.fieldNames())
    key = F.coalesce("state", F.lit(""))
    files = rows.groupBy(key.alias("_key")).agg(F.ceil(F.count(F.lit(1)) / file_rows).alias("_files"))
    dealt = rows.join(files, key == F.col("_key")).withColumn("_file", F.pmod(F.xxhash64(*rows.columns), "_files"))
    dealt.repartition("_key", "_file").select(*rows.columns).write.mode("errorifexists").option(
        "maxRecordsPerFile", file_rows).partitionBy("state").parquet(path)
    return parquet_scan(silver.sparkSession, path, SILVER_SCHEMA).select(*silver.columns)


def silver_compaction_by_state(spark: SparkSession, root: str, file_bytes: int = 128 << 20, row_bytes: int = 100) -> DataFrame:
    """Stored Silver rewritten into files of about ``file_bytes``, one folder per state.

    ``row_bytes`` is what a row takes in Parquet."""
    return compact_by_state(silver_breweries(spark, root), fresh_folder(spark, "silver-compacted"), file_bytes // row_bytes)


SILVER_COMPACTION_BY_STATE_SQL = "SELECT * REPLACE (nullif(state, '') AS state) FROM silver_breweries"
