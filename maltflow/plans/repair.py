"""Finding the feed runs whose stored Silver or Gold no longer matches Bronze, and rebuilding only those."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.operators.aggregate import group_count
from maltflow.operators.clean import blank_to_null, refine
from maltflow.sources.snapshots import SnapshotTable

SILVER_RUN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("run_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("brewery_type", T.StringType()), T.StructField("missing_critical_fields", T.BooleanType()),
    T.StructField("ingestion_date", T.TimestampType()), T.StructField("state", T.StringType()),
])
GOLD_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("state", T.StringType()),
    T.StructField("brewery_type", T.StringType()), T.StructField("brewery_count", T.LongType()),
])
_PAIR = ["run_id", "state", "brewery_type"]


def run_fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(run_id, fingerprint): equal for equal rows, repeats included, in any order.

    The fingerprint holds the number of rows and the sums of two independent
    64-bit hashes.  A NULL hashes unlike any value in its place."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return rows.groupBy("run_id").agg(F.concat_ws(" ", F.count(F.lit(1)), *sums).alias("fingerprint"))


def differing_runs(right: DataFrame, stored: DataFrame, columns: list[str], runs: list[int]) -> list[int]:
    """Those of the runs whose stored rows are not the right ones."""
    both = run_fingerprints(right, columns).withColumnRenamed("fingerprint", "wanted").join(
        run_fingerprints(stored, columns), "run_id", "full")
    differ = both.where(F.col("run_id").isin(runs) & ~F.col("wanted").eqNullSafe(F.col("fingerprint")))
    return sorted(r["run_id"] for r in differ.select("run_id").collect())


def _replace(table: SnapshotTable, rows: DataFrame, runs: list[int]) -> None:
    """Commits the runs' rows anew; a run that should have none is withdrawn."""
    if runs:
        written = table.commit_each(rows.where(F.col("run_id").isin(runs)), "run_id")
        for run_id in set(runs) - set(written):
            table.withdraw(run_id)


def repair_layers(bronze: DataFrame, silver: SnapshotTable, gold: SnapshotTable, at=None) -> DataFrame:
    """Replaces the stored Silver and Gold of every run in Bronze that they do not match.

    Both tables hold one version per run.  Each run is compared by fingerprints, so
    only one row per run and layer is brought together, and the files of matching
    runs are read but never written.  A run's ingestion time is not compared.
    Silver is mended before Gold; a repair that was stopped finds the rest when it
    runs again, and one after a complete repair writes nothing.  Returns Gold per run with
    what was replaced; runs that Bronze lacks stay as they are."""
    runs = [r[0] for r in bronze.select("run_id").distinct().collect()]
    right = refine(bronze, at=at or datetime.now(timezone.utc)).withColumn("state", blank_to_null("state")).select(
        *SILVER_RUN_SCHEMA.fieldNames())
    compared = [c for c in SILVER_RUN_SCHEMA.fieldNames() if c != "ingestion_date"]
    silver_runs = differing_runs(right, silver.read_all(SILVER_RUN_SCHEMA), compared, runs)
    _replace(silver, right, silver_runs)

    def stored() -> DataFrame:
        # Several writers may have counted parts of a run.
        return gold.read_all(GOLD_RUN_SCHEMA).groupBy(*_PAIR).agg(F.sum("brewery_count").alias("brewery_count"))

    counted = group_count(right, _PAIR)
    gold_runs = differing_runs(counted, stored(), GOLD_RUN_SCHEMA.fieldNames(), runs)
    _replace(gold, counted, gold_runs)
    return stored().withColumns({
        "silver_replaced": F.col("run_id").isin(silver_runs), "gold_replaced": F.col("run_id").isin(gold_runs)})
