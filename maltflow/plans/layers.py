"""The three layers and the chain that runs them.

* Bronze lands every record of the counted feed pages of runs whose pages are
  all good, as JSON Lines with NULL fields written out, one committed version
  per run (numbered by the run id).  Every page of a run is validated before
  the run is committed, so a failed run adds nothing and leaves Bronze intact.
  A run whose attempts have changed since it was judged is judged again and
  replaces its earlier records; one without changes is not parsed again.

Each layer is a ``SnapshotTable``: Silver and Gold are replaced by committing
a new version, so readers see the old layer or the new one, never a mix.
* Silver profiles the critical fields, flags incomplete records, drops
  records without a state, defaults the type, stamps the rows and stores them
  as Parquet partitioned by state.  The null profile is taken with
  ``observe`` during the write, so Silver reads Bronze once.
* Gold counts Silver rows per (state, brewery_type) and stores them as Parquet.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.operators.aggregate import group_count
from maltflow.operators.clean import refine
from maltflow.operators.pages import counted_attempts, parse_attempts, record_fields
from maltflow.operators.quality import null_counts, warn_null_counts
from maltflow.plans.runlog import RunLog
from maltflow.sources.snapshots import SnapshotTable
from maltflow.sources.tables import CRITICAL_FIELDS, EXTRA_SCHEMA, FEED_RECORD_SCHEMA

# Bronze records as landed from feed pages: the feed fields, the extra fields
# some runs carry, and where the record came from.
BRONZE_SCHEMA = T.StructType(
    FEED_RECORD_SCHEMA.fields + EXTRA_SCHEMA.fields
    + [T.StructField("run_id", T.LongType()), T.StructField("page", T.IntegerType())]
)

@dataclass(frozen=True)
class PipelineSpec:
    """Where the layers live and what the cleaning rules are."""

    root: str
    dataset: str = "breweries"
    critical_fields: tuple = tuple(CRITICAL_FIELDS)
    required_fields: tuple = ("state",)
    defaults: dict = field(default_factory=lambda: {"brewery_type": "unknown"})
    partition_by: str = "state"
    group_by: tuple = ("state", "brewery_type")
    count_name: str = "brewery_count"
    ingested_at: datetime | None = None

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}/{self.dataset}"

    def table(self, spark: SparkSession, layer: str) -> SnapshotTable:
        return SnapshotTable(spark, self.path(layer), "json" if layer == "bronze" else "parquet")

    @property
    def log_folder(self) -> str:
        return f"{self.root}/logs"


def silver_schema(bronze_schema: T.StructType, partition_by: str = "state") -> T.StructType:
    """Schema of Silver rows built from the given Bronze schema, key last."""
    fields = [f for f in bronze_schema.fields if f.name != partition_by]
    key = [f for f in bronze_schema.fields if f.name == partition_by]
    return T.StructType(
        fields
        + [T.StructField("missing_critical_fields", T.BooleanType()), T.StructField("ingestion_date", T.TimestampType())]
        + key
    )


def land_feed_pages(pages: DataFrame, bronze: SnapshotTable, log: RunLog | None = None, withdraw: bool = False) -> dict:
    """Lands the records of every run whose counted pages are all good, each
    run committed to Bronze as its own version.

    Returns {"landed": [run ids], "failed": {run id: number of bad pages}}.
    The bad pages of each refused run are committed to the table
    ``rejected_pages(bronze)`` until the run lands.  A run that landed before
    and is refused now keeps its earlier records, or with ``withdraw`` loses
    them.  Runs judged before on the same attempts are not judged again.
    """
    rejected = rejected_pages(bronze)
    attempt = F.xxhash64("page", "page_id", "requested_at", "http_status", "body").cast("decimal(38,0)")
    content = {
        r["run_id"]: f"{int(r['attempts']) % (1 << 64):016x}"
        for r in pages.where("run_id is not null").groupBy("run_id").agg(F.sum(attempt).alias("attempts")).collect()
    }
    in_bronze, in_rejected = bronze.contents(), rejected.contents()
    landed = [r for r, c in content.items() if in_bronze.get(r) == c and in_rejected.get(r) != c]
    failed = {r: rejected.read(version=r).count() for r, c in content.items() if in_rejected.get(r) == c}
    pending = [r for r in content if r not in failed and r not in landed]
    if pending:
        new_landed, new_failed = _land_runs(pages.where(F.col("run_id").isin(pending)), content, bronze, log, withdraw)
        landed += new_landed
        failed |= new_failed
    return {"landed": sorted(landed), "failed": failed}


def stage_pages(pages: DataFrame, path: str) -> tuple[DataFrame, dict[int, int]]:
    """Parses the counted attempt of every page once and stores the result by run at the new folder ``path``.

    Returns the stored rows, one per record and one for every page without
    records, and the number of bad pages of each run."""
    judged = parse_attempts(counted_attempts(pages))
    rows = judged.select(
        "run_id", "page", "page_id", "http_status", "reason", "good",
        F.posexplode_outer("records").alias("_pos", "_record"),
    ).select(
        "page_id", "http_status", "reason", "good", "_pos",
        *[c for c in record_fields(F.col("_record"))], "run_id", "page",
    )
    rows.write.mode("errorifexists").partitionBy("run_id").parquet(path)
    staged = pages.sparkSession.read.schema(rows.schema).parquet(path)
    status = staged.groupBy("run_id").agg(F.count_if(~F.col("good") & F.col("_pos").isNull()).alias("bad_pages")).collect()
    return staged, {r["run_id"]: r["bad_pages"] for r in status}


def _land_runs(pages: DataFrame, content: dict, bronze: SnapshotTable, log: RunLog | None, withdraw: bool) -> tuple[list, dict]:
    """Judges the runs of the given pages and commits each as landed or refused."""
    staged, bad_pages = stage_pages(pages, f"{bronze.path}/_staging/{uuid.uuid4().hex}")
    landed = sorted(r for r, n in bad_pages.items() if n == 0)
    failed = {r: n for r, n in bad_pages.items() if n > 0}
    rejected = rejected_pages(bronze)
    for run_id, n in sorted(failed.items()):
        bad = staged.where((F.col("run_id") == F.lit(run_id)) & ~F.col("good"))
        if withdraw:
            bronze.withdraw(run_id)
        rejected.commit(
            bad.select("run_id", "page", "page_id", "http_status", "reason"), version=run_id, content=content[run_id])
        if log is not None:
            log.warning("BronzeLayer", f"run {run_id} not landed: {n} bad pages, listed in {rejected.path}")
    for run_id in landed:
        # The run filter prunes the staged table to the run's folder.
        records = staged.where((F.col("run_id") == F.lit(run_id)) & F.col("_pos").isNotNull())
        rejected.withdraw(run_id)
        bronze.commit(records.select(*BRONZE_SCHEMA.fieldNames()), version=run_id, content=content[run_id])
    return landed, failed


def rejected_pages(bronze: SnapshotTable) -> SnapshotTable:
    """Bad pages of the runs that were refused, one committed version per run."""
    return SnapshotTable(bronze.spark, f"{bronze.path}/_rejected")


def read_bronze(bronze: SnapshotTable, schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """Bronze: the records of every landed run."""
    return bronze.read_all(schema)


def write_silver(bronze: DataFrame, silver: SnapshotTable, at=None, critical=CRITICAL_FIELDS,
                 partition_by: str = "state", log: RunLog | None = None) -> dict:
    """Writes Silver from Bronze rows; returns the null counts of the input.

    The counts are observed during the write (one pass) and one warning is
    logged per field with NULLs; the profile never fails the run."""
    critical = list(critical)
    obs = Observation("critical_nulls")
    observed = bronze.observe(obs, F.count(F.lit(1)).alias("_rows"), *null_counts(critical))
    version = silver.commit(refine(observed, at=at, critical=critical, partition_by=partition_by), [partition_by])
    # A plan that turns out empty drops the observation, so nothing would ever be observed.
    counts = dict(obs.get) if silver.data_files(version) else bronze.agg(*null_counts(critical)).first().asDict()
    counts.pop("_rows", None)
    messages = warn_null_counts(counts)
    if log is not None:
        for m in messages:
            log.warning("SilverLayer", m)
    return counts


def read_silver(silver: SnapshotTable, schema: T.StructType) -> DataFrame:
    """Reads Silver with a declared schema: keys such as '01' and '1' stay text."""
    return silver.read(schema)


def write_gold(silver: DataFrame, gold: SnapshotTable, keys=("state", "brewery_type"), name: str = "brewery_count") -> None:
    gold.commit(group_count(silver, keys, name))


GOLD_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("brewery_type", T.StringType()),
    T.StructField("brewery_count", T.LongType()),
])


def bronze_layer(spark: SparkSession, spec: PipelineSpec, pages: DataFrame, log: RunLog) -> dict:
    log.info("BronzeLayer", "bronze run started")
    try:
        result = land_feed_pages(pages, spec.table(spark, "bronze"), log)
    except Exception as e:
        log.error("BronzeLayer", f"bronze run failed: {e}")
        raise
    log.info("BronzeLayer", f"bronze run finished: runs landed {result['landed']}")
    return result


def silver_layer(spark: SparkSession, spec: PipelineSpec, log: RunLog) -> dict:
    log.info("SilverLayer", "silver run started")
    try:
        bronze = read_bronze(spec.table(spark, "bronze"))
        counts = write_silver(bronze, spec.table(spark, "silver"), spec.ingested_at, spec.critical_fields,
                              spec.partition_by, log)
    except Exception as e:
        log.error("SilverLayer", f"silver run failed: {e}")
        raise
    log.info("SilverLayer", "silver run finished")
    return counts


def gold_layer(spark: SparkSession, spec: PipelineSpec, log: RunLog) -> None:
    log.info("GoldLayer", "gold run started")
    try:
        silver = read_silver(spec.table(spark, "silver"), silver_schema(BRONZE_SCHEMA, spec.partition_by))
        write_gold(silver, spec.table(spark, "gold"), spec.group_by, spec.count_name)
    except Exception as e:
        log.error("GoldLayer", f"gold run failed: {e}")
        raise
    log.info("GoldLayer", "gold run finished")


def medallion_pipeline(spark: SparkSession, spec: PipelineSpec, pages: DataFrame) -> DataFrame:
    """Feed pages to Bronze, Silver and Gold, each layer written in turn.

    A failing layer raises and leaves the later layers untouched; every layer
    records its start, end and errors in the run log.  Returns Gold as read
    back from storage."""
    log = RunLog.for_run(spark, spec.log_folder)
    bronze_layer(spark, spec, pages, log)
    silver_layer(spark, spec, log)
    gold_layer(spark, spec, log)
    return spec.table(spark, "gold").read(GOLD_SCHEMA)
