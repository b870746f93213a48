"""Announcing, as page responses arrive, whether each feed run lands.

The state of a run holds the attempt that counts for each of its pages and,
apart from them, its bad pages, so an arriving attempt touches only its own
page.  A run closes when no attempt for it has arrived for a while: a timer,
set again by every attempt, then announces the decision.  An attempt that
arrives later still counts, and announces a new decision at once.  Time is
that of arrival, since by request time late attempts would be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from maltflow.operators.pages import parse_attempts
from maltflow.operators.snapshot import latest_rows
from maltflow.sources.snapshots import SnapshotTable
from maltflow.streaming.jobs import run_available

DECISION = "run_id long, lands boolean, bad_pages array<int>, closed boolean"
# Timers wait for the clock, so a stream that also runs batches without data would not end before the last of them.
_DRAINING = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class RunStatus(StatefulProcessor):
    """Emits a run's decision when it closes and whenever attempts arrive; ``closed`` tells them apart."""

    def __init__(self, close_after: timedelta):
        self.wait = int(close_after.total_seconds() * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pages = handle.getMapState("pages", "page int", "at long, page_id long, good boolean")
        self.bad = handle.getMapState("bad", "page int", "page int")
        self.closed = handle.getValueState("closed", "closed boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for page, at, page_id, good in zip(*(batch[c].tolist() for c in ("page", "at", "page_id", "good"))):
                known = self.pages.getValue((page,)) if self.pages.containsKey((page,)) else None
                if known is None or (at, page_id) > (known[0], known[1]):
                    self.pages.updateValue((page,), (at, page_id, good))
                    if not good:
                        self.bad.updateValue((page,), (page,))
                    elif self.bad.containsKey((page,)):
                        self.bad.removeKey((page,))
        if not self.closed.exists():
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait)
        yield self._decision(key)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.closed.update((True,))
        yield self._decision(key)

    def _decision(self, key) -> pd.DataFrame:
        bad = sorted(k[0] for k in self.bad.keys())
        return pd.DataFrame({"run_id": [key[0]], "lands": [not bad], "bad_pages": [bad], "closed": [self.closed.exists()]})

    def close(self) -> None:
        pass


def run_decisions(stream: DataFrame, work: str, close_after: timedelta = timedelta(minutes=10)) -> DataFrame:
    """(run_id, lands, bad_pages) of every run, once the input that is there now has been taken in.

    The table ``<work>/decisions`` gets the decisions of every batch as one version;
    rows with ``closed`` are the announcements.  Runs still open when the input
    ends are returned as they stand.  Started again with the same folder,
    the stream goes on from where it stopped."""
    spark = stream.sparkSession
    attempts = parse_attempts(stream).select("run_id", "page", F.unix_micros("requested_at").alias("at"), "page_id", "good")
    decisions = attempts.groupBy("run_id").transformWithStateInPandas(
        RunStatus(close_after), DECISION, outputMode="Update", timeMode="ProcessingTime")
    table = SnapshotTable(spark, f"{work}/decisions")

    def publish(batch: DataFrame, batch_id: int) -> None:
        SnapshotTable(batch.sparkSession, table.path).commit(batch.withColumn("batch", F.lit(batch_id).cast("long")), version=batch_id + 1)

    before = {key: spark.conf.get(key) for key in _DRAINING}
    try:
        for key, value in _DRAINING.items():
            spark.conf.set(key, value)
        run_available(decisions.writeStream.outputMode("update").foreachBatch(publish), f"{work}/checkpoint", spark)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    every = table.read_all(spark.createDataFrame([], DECISION + ", batch long").schema)
    return latest_rows(every, ["run_id"], ["batch", "closed"]).select("run_id", "lands", "bad_pages")
