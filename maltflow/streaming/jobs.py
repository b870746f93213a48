"""Structured Streaming versions of the landing, refining and monitoring jobs.

Every job takes a streaming DataFrame and a work folder.  Progress and
operator state live in ``<work>/checkpoint``; sinks are exactly-once (file
sinks with their metadata log, or ``foreachBatch`` writes committed as the
version numbered by the batch, so a replayed batch commits nothing twice).  A
stopped job started again with the same work folder resumes where it stopped.

``run_available`` drains the input that is there now and stops; the same
writers run continuously with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from maltflow.functions.times import parse_updated_at
from maltflow.operators.clean import refine
from maltflow.operators.logs import parse_lines
from maltflow.operators.snapshot import latest_rows
from maltflow.sources.snapshots import SnapshotTable
from maltflow.sources.tables import FEED_FIELDS


def run_available(writer: DataStreamWriter, checkpoint: str, spark: SparkSession | None = None,
                  state_partitions: int | None = None) -> None:
    """Runs a stream over all input available now, then stops; raises its failure.

    A stateful stream keeps its number of state partitions for the life of its
    checkpoint, taken from the shuffle partitions when it first starts.  It is
    set here to ``state_partitions`` (default: the cluster's parallelism, one
    state partition per core) for the start only; the session keeps its value."""
    previous = None
    if spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        n = state_partitions or spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def state_type_counts(stream: DataFrame, work: str, state_partitions: int | None = None) -> DataFrame:
    """Running rows per (state, brewery_type) over records with a state, NULL type
    read as 'unknown'; the aggregate state lives in the checkpoint."""
    counts = (
        stream.where(F.col("state").isNotNull())
        .withColumn("brewery_type", F.coalesce("brewery_type", F.lit("unknown")))
        .groupBy("state", "brewery_type")
        .agg(F.count(F.lit(1)).alias("brewery_count"))
    )
    sink = f"{work}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every group each batch: one small table.
        SnapshotTable(batch.sparkSession, sink).commit(batch, version=batch_id + 1)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint",
                  _spark(stream), state_partitions)
    return SnapshotTable(_spark(stream), sink).read(counts.schema)


def dedup_landings(stream: DataFrame, work: str, state_partitions: int | None = None) -> DataFrame:
    """Passes each landed record on once per (id, run_id, page), in whatever order records arrive.

    Seen keys stay in the checkpoint without expiry, so a late record is never lost."""
    deduped = stream.dropDuplicates(["id", "run_id", "page"])
    sink = f"{work}/records"
    run_available(deduped.writeStream.format("parquet").option("path", sink), f"{work}/checkpoint",
                  _spark(stream), state_partitions)
    return _spark(stream).read.schema(stream.schema).parquet(sink)


def silver_from_feed(stream: DataFrame, work: str) -> DataFrame:
    """Refines landed records into Silver continuously, partitioned by state.

    ingestion_date is the processing time of each micro-batch."""
    refined = refine(stream)
    sink = f"{work}/silver"
    run_available(
        refined.writeStream.format("parquet").option("path", sink).partitionBy("state"), f"{work}/checkpoint"
    )
    return _spark(stream).read.schema(refined.schema).parquet(sink)


def daily_update_events(stream: DataFrame, work: str, state_partitions: int | None = None) -> DataFrame:
    """Distinct (id, change time) events per UTC day of the change time.

    Late records count whenever they arrive, so seen pairs are kept in the
    checkpoint without expiry; each batch adds its new pairs' days."""
    events = (
        stream.select("id", parse_updated_at("updated_at").alias("updated_ts"))
        .where(F.col("updated_ts").isNotNull())
        .dropDuplicates(["id", "updated_ts"])
    )
    sink = f"{work}/events"
    run_available(events.writeStream.format("parquet").option("path", sink), f"{work}/checkpoint",
                  _spark(stream), state_partitions)
    pairs = _spark(stream).read.schema(events.schema).parquet(sink)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("updated_ts") / F.lit(86_400_000_000)).cast("int"))
    return pairs.groupBy(utc_day.alias("day")).agg(F.count(F.lit(1)).alias("events"))


def current_state_upsert(stream: DataFrame, work: str, state_partitions: int | None = None,
                         compact_every: int = 50) -> DataFrame:
    """Each brewery's newest record (greatest run_id, then fetched_at, then page),
    kept by a streaming aggregate keyed by id.

    Each batch emits only the ids it changed, committed as that batch's version
    of a change table; every ``compact_every`` batches the newest row per id is
    committed as a snapshot.  The table keyed by id is the newest row per id
    over the latest snapshot and the changes after it, so reads stay bounded
    and a late page of an older run never replaces a newer row."""
    payload = [c for c in FEED_FIELDS if c != "id"] + ["run_id", "fetched_at", "page"]
    newest = stream.groupBy("id").agg(
        F.max_by(F.struct(*payload), F.struct("run_id", "fetched_at", "page")).alias("_row")
    ).select("id", "_row.*")
    def current(spark: SparkSession) -> DataFrame:
        snapshots = SnapshotTable(spark, f"{work}/snapshots")
        base = snapshots.current_version()
        rows = SnapshotTable(spark, f"{work}/changes").read_all(newest.schema, after=base)
        if base is not None:
            rows = rows.unionByName(snapshots.read(newest.schema))
        return latest_rows(rows, ["id"], ["run_id", "fetched_at", "page"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        SnapshotTable(batch.sparkSession, f"{work}/changes").commit(batch, version=version)
        if version % compact_every == 0:
            SnapshotTable(batch.sparkSession, f"{work}/snapshots").commit(current(batch.sparkSession), version=version)

    run_available(newest.writeStream.outputMode("update").foreachBatch(upsert), f"{work}/checkpoint",
                  _spark(stream), state_partitions)
    return current(_spark(stream)).select(*FEED_FIELDS, F.col("run_id").alias("last_run_id"), "fetched_at")


def log_error_alerts(stream: DataFrame, work: str) -> DataFrame:
    """ERROR entries of the run log as lines arrive (stateless; exactly-once sink)."""
    errors = (
        parse_lines(stream)
        .where(F.col("is_entry") & (F.col("level") == "ERROR"))
        .select("log_file", "line_no", "ts", "layer", "message")
    )
    sink = f"{work}/alerts"
    run_available(errors.writeStream.format("parquet").option("path", sink), f"{work}/checkpoint")
    return _spark(stream).read.schema(errors.schema).parquet(sink)


def landing_windows(stream: DataFrame, work: str, delay: str = "2 hours", state_partitions: int | None = None) -> DataFrame:
    """Hourly counts of landed records by fetch time.  A window closes once the
    watermark (latest fetch time seen minus ``delay``) passes its end; records
    older than the watermark are dropped."""
    counts = (
        stream.withWatermark("fetched_at", delay)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records")
    )
    sink = f"{work}/windows"
    run_available(counts.writeStream.format("parquet").outputMode("append").option("path", sink), f"{work}/checkpoint",
                  _spark(stream), state_partitions)
    return _spark(stream).read.schema(counts.schema).parquet(sink)
