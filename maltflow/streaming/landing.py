"""Landing feed page responses continuously, releasing a run only when it is whole.

Each micro-batch appends its page attempts to a staging table (one committed
version per batch, partitioned by run, so a replayed batch adds nothing and a
run's attempts are read by partition pruning), and folds its latest request
time per run into a small run summary (one row per run).  A run is *closed* once the stream
has seen a request at least ``close_after`` later than the run's last attempt.
A closed run is then judged from its staged attempts, as the batch landing
does: the counted attempt of every page must be good, or the run is refused.
An attempt that arrives later still, however late, has its run judged again at
once, which replaces or withdraws its records.  ``flush`` closes the runs still
open when the input ends, and a restart may add to them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.plans.layers import BRONZE_SCHEMA, land_feed_pages, rejected_pages
from maltflow.sources.snapshots import SnapshotTable
from maltflow.streaming.jobs import run_available

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("last_at", T.TimestampType()),
])


class RunLanding:
    def __init__(self, spark: SparkSession, work: str, close_after: timedelta = timedelta(days=1)):
        self.spark = spark
        self.work = work.rstrip("/")
        self.close_after = close_after
        self.staging = SnapshotTable(spark, f"{self.work}/staging")
        self.summary = SnapshotTable(spark, f"{self.work}/runs")
        self.bronze = SnapshotTable(spark, f"{self.work}/bronze", "json")

    def refused(self) -> set[int]:
        """Runs with a bad page, listed in the rejected pages beside Bronze."""
        return set(rejected_pages(self.bronze).versions())

    def released(self) -> list[int]:
        """Runs whose records are in Bronze (one committed version per run)."""
        return self.bronze.versions()

    def decided(self) -> set[int]:
        return set(self.released()) | self.refused()

    def _close_ready(self, final: bool, arrived: set[int] = frozenset()) -> None:
        """Judges the runs that are closed now, and those judged before that got new attempts."""
        if not self.summary.versions():
            return
        per_run = self.summary.read(SUMMARY_SCHEMA).collect()
        latest = max((r["last_at"] for r in per_run), default=None)
        done = self.decided()
        ready = [
            r["run_id"] for r in per_run
            if (r["run_id"] in arrived if r["run_id"] in done else final or r["last_at"] + self.close_after <= latest)
        ]
        if ready:
            staged = self.staging.read_all(ATTEMPT_SCHEMA).where(F.col("run_id").isin(ready))
            land_feed_pages(staged, self.bronze, withdraw=True)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        attempts = batch.select(*ATTEMPT_SCHEMA.fieldNames())
        self.staging.commit(attempts, ["run_id"], version=version)
        if version not in self.summary.versions():
            latest = attempts.groupBy("run_id").agg(F.max("requested_at").alias("last_at"))
            if self.summary.versions():
                latest = latest.unionByName(self.summary.read(SUMMARY_SCHEMA))
            folded = latest.groupBy("run_id").agg(F.max("last_at").alias("last_at"))
            self.summary.commit(folded, version=version)
        self._close_ready(final=False, arrived={r[0] for r in attempts.select("run_id").distinct().collect()})

    def flush(self) -> None:
        """Closes every run still open (the input has ended)."""
        self._close_ready(final=True)

    def read_bronze(self) -> DataFrame:
        """Bronze records of the released runs."""
        return self.bronze.read_all(BRONZE_SCHEMA)


def bronze_from_pages(stream: DataFrame, work: str, close_after: timedelta = timedelta(days=1)) -> DataFrame:
    """Lands page responses as they arrive; returns Bronze as read back once the
    available input has been drained and the open runs flushed."""
    landing = RunLanding(stream.sparkSession, work, close_after)
    run_available(stream.writeStream.foreachBatch(landing.process_batch), f"{work}/checkpoint")
    landing.flush()
    return landing.read_bronze()
