"""History jobs: current rows, change versions, run-to-run diffs and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltflow.functions.text import normal_type
from maltflow.operators.snapshot import current_rows, history_versions, run_representatives, run_sequence, snapshot_diff
from maltflow.sources.tables import FEED_FIELDS, TRACKED_FIELDS, brewery_feed


def brewery_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per brewery id across all landed runs, with first and last run seen."""
    cur = current_rows(brewery_feed(spark, root))
    return cur.select(*FEED_FIELDS, "first_run_id", F.col("run_id").alias("last_run_id"), "runs_seen", "fetched_at")


BREWERY_CURRENT_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id DESC, fetched_at DESC, page DESC) AS rn,
         min(run_id) OVER (PARTITION BY id) AS first_run_id
  FROM brewery_feed
), seen AS (SELECT id, count(DISTINCT run_id) AS runs_seen FROM brewery_feed GROUP BY id)
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
       longitude, latitude, phone, website_url, state, street, updated_at, first_run_id, run_id AS last_run_id,
       CAST(runs_seen AS BIGINT) AS runs_seen, fetched_at
FROM ranked JOIN seen USING (id) WHERE rn = 1
"""

_REPS_SQL = """
WITH reps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, run_id ORDER BY fetched_at DESC, page DESC) AS rn FROM brewery_feed
  ) WHERE rn = 1
)
"""


def brewery_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each brewery's change history as versions with validity ranges over runs."""
    return history_versions(brewery_feed(spark, root), TRACKED_FIELDS)


def snapshot_diff_runs(spark: SparkSession, root: str, run_a: int = 202521, run_b: int = 202522) -> DataFrame:
    """Breweries added, removed or changed between two runs, naming the changed fields."""
    return snapshot_diff(brewery_feed(spark, root), run_a, run_b, TRACKED_FIELDS)


def state_counts_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Breweries per state in every run, with the change from the previous run."""
    feed = brewery_feed(spark, root)
    reps = run_representatives(feed.select("id", "run_id", "fetched_at", "page", "state"))
    counts = reps.groupBy("run_id", "state").agg(F.count(F.lit(1)).alias("ids"))
    seq = run_sequence(feed).select("run_id", "prev_run_id")
    cur = counts.join(seq, "run_id").alias("c")
    prev = counts.alias("p")
    joined = cur.join(
        prev,
        (F.col("c.prev_run_id") == F.col("p.run_id")) & F.col("c.state").eqNullSafe(F.col("p.state")),
        "left",
    )
    prev_ids = F.when(F.col("c.prev_run_id").isNotNull(), F.coalesce(F.col("p.ids"), F.lit(0)))
    return joined.select(
        F.col("c.run_id").alias("run_id"), F.col("c.state").alias("state"), F.col("c.ids").alias("ids"),
        prev_ids.alias("prev_ids"), (F.col("c.ids") - prev_ids).alias("delta"),
    )


STATE_COUNTS_BY_RUN_SQL = _REPS_SQL + """
, c AS (SELECT run_id, state, count(*) AS ids FROM reps GROUP BY run_id, state),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run FROM (SELECT DISTINCT run_id FROM brewery_feed))
SELECT c.run_id, c.state, CAST(c.ids AS BIGINT) AS ids,
       CAST(CASE WHEN runs.prev_run IS NULL THEN NULL ELSE coalesce(p.ids, 0) END AS BIGINT) AS prev_ids,
       CAST(c.ids - CASE WHEN runs.prev_run IS NULL THEN NULL ELSE coalesce(p.ids, 0) END AS BIGINT) AS delta
FROM c JOIN runs USING (run_id)
LEFT JOIN c p ON p.run_id = runs.prev_run AND p.state IS NOT DISTINCT FROM c.state
"""


def openings_closures_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: active ids, ids seen for the first time, ids gone since the previous run.

    One window per id over its runs (never more rows than runs) marks each
    appearance as first or not and as followed by the next run or not; one
    aggregate then counts appearances per run and departures per following run."""
    feed = brewery_feed(spark, root)
    # One row per feed run: the number of runs does not grow with the data.
    seq = run_sequence(feed)
    present = feed.select("id", "run_id").distinct().join(seq, "run_id")
    w = Window.partitionBy("id").orderBy("run_id")
    marked = present.select(
        "run_id", "next_run_id",
        F.lag("run_id").over(w).isNull().alias("_first"),
        F.lead("run_id").over(w).alias("_next_seen"),
    )
    gone = F.col("next_run_id").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("next_run_id"))
    events = marked.select(F.explode(F.array(
        F.struct(F.col("run_id").alias("run_id"), F.lit(1).alias("active"),
                 F.col("_first").cast("int").alias("new"), F.lit(0).alias("gone")),
        F.struct(F.col("next_run_id").alias("run_id"), F.lit(0).alias("active"), F.lit(0).alias("new"),
                 gone.cast("int").alias("gone")),
    )).alias("e")).select("e.*").where(F.col("run_id").isNotNull())
    return events.groupBy("run_id").agg(
        F.sum("active").cast("bigint").alias("active"),
        F.sum("new").cast("bigint").alias("new_ids"),
        F.sum("gone").cast("bigint").alias("gone_ids"),
    )


OPENINGS_CLOSURES_BY_RUN_SQL = """
WITH present AS (SELECT DISTINCT id, run_id FROM brewery_feed),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run FROM (SELECT DISTINCT run_id FROM brewery_feed)),
firsts AS (SELECT id, min(run_id) AS run_id FROM present GROUP BY id)
SELECT r.run_id,
       CAST((SELECT count(*) FROM present p WHERE p.run_id = r.run_id) AS BIGINT) AS active,
       CAST((SELECT count(*) FROM firsts f WHERE f.run_id = r.run_id) AS BIGINT) AS new_ids,
       CAST((SELECT count(*) FROM present p WHERE p.run_id = r.prev_run
             AND NOT EXISTS (SELECT 1 FROM present q WHERE q.run_id = r.run_id AND q.id = p.id)) AS BIGINT) AS gone_ids
FROM runs r
"""


def type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How breweries move between types from one appearance to the next.

    The window runs per id over one row per run, so no group is larger than
    the number of runs."""
    reps = run_representatives(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", "brewery_type"))
    w = Window.partitionBy("id").orderBy("run_id")
    typed = reps.select("id", "run_id", normal_type("brewery_type").alias("to_type"))
    moves = typed.withColumn("from_type", F.lag("to_type").over(w)).where(
        F.col("from_type").isNotNull() & (F.col("from_type") != F.col("to_type"))
    )
    return moves.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("breweries")
    )


TYPE_TRANSITIONS_SQL = _REPS_SQL + """
, t AS (
  SELECT id, run_id,
         CASE WHEN brewery_type IS NULL OR trim(brewery_type) = '' THEN 'unknown' ELSE lower(trim(brewery_type)) END AS to_type
  FROM reps
), m AS (
  SELECT id, lag(to_type) OVER (PARTITION BY id ORDER BY run_id) AS from_type, to_type FROM t
)
SELECT from_type, to_type, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT id) AS BIGINT) AS breweries
FROM m WHERE from_type IS NOT NULL AND from_type <> to_type GROUP BY from_type, to_type
"""

SNAPSHOT_DIFF_RUNS_SQL = _REPS_SQL + """
, a AS (SELECT * FROM reps WHERE run_id = 202521), b AS (SELECT * FROM reps WHERE run_id = 202522),
j AS (
  SELECT coalesce(a.id, b.id) AS id, a.id IS NULL AS only_b, b.id IS NULL AS only_a,
         list_filter([
""" + ",\n".join(
    f"           CASE WHEN a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in TRACKED_FIELDS
) + """
         ], lambda x: x IS NOT NULL) AS diff
  FROM a FULL OUTER JOIN b ON a.id = b.id
)
SELECT id, CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN only_a OR only_b THEN NULL ELSE diff END AS changed_fields
FROM j WHERE only_a OR only_b OR len(diff) > 0
"""

BREWERY_HISTORY_VERSIONS_SQL = _REPS_SQL + """
, marked AS (
  SELECT *, CASE WHEN lag(run_id) OVER w IS NULL OR """ + " OR ".join(
    f"{f} IS DISTINCT FROM lag({f}) OVER w" for f in TRACKED_FIELDS
) + """ THEN 1 ELSE 0 END AS start
  FROM reps WINDOW w AS (PARTITION BY id ORDER BY run_id)
), numbered AS (
  SELECT *, CAST(sum(start) OVER (PARTITION BY id ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS INTEGER) AS version
  FROM marked
), versions AS (
  SELECT id, version, min(run_id) AS valid_from_run, max(run_id) AS last_seen_run, """ + ", ".join(
    f"arg_min({f}, run_id) AS {f}" for f in TRACKED_FIELDS
) + """
  FROM numbered GROUP BY id, version
)
SELECT id, version, valid_from_run, lead(valid_from_run) OVER (PARTITION BY id ORDER BY version) AS valid_to_run,
       last_seen_run, lead(valid_from_run) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current, """ + ", ".join(
    TRACKED_FIELDS) + """
FROM versions
"""


def field_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each tracked field changes between consecutive appearances of a
    brewery, and how many breweries it changed for.

    The window runs per id over one row per run; the changes are stacked as
    (field, id) pairs and counted in one aggregate."""
    fields = list(TRACKED_FIELDS)
    reps = run_representatives(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", *fields))
    w = Window.partitionBy("id").orderBy("run_id")
    with_prev = reps.select("id", "run_id", F.lag("run_id").over(w).alias("_prev_run"),
                            *fields, *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    changes = with_prev.where(F.col("_prev_run").isNotNull()).select(
        "id",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), (~F.col(f).eqNullSafe(F.col(f"_prev_{f}"))).alias("changed"))
            for f in fields
        ])).alias("c"),
    ).select("id", "c.field", "c.changed")
    return changes.groupBy("field").agg(
        F.count_if("changed").alias("changes"),
        F.count_distinct(F.when(F.col("changed"), F.col("id"))).alias("breweries"),
    )


FIELD_CHANGE_COUNTS_SQL = _REPS_SQL + """
, pairs AS (
  SELECT id, run_id, lag(run_id) OVER w AS prev_run, """ + ", ".join(
    f"{f} IS DISTINCT FROM lag({f}) OVER w AS ch_{f}" for f in TRACKED_FIELDS
) + """
  FROM reps WINDOW w AS (PARTITION BY id ORDER BY run_id)
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, CAST(count(*) FILTER (WHERE ch_{f}) AS BIGINT) AS changes, "
    f"CAST(count(DISTINCT id) FILTER (WHERE ch_{f}) AS BIGINT) AS breweries FROM pairs WHERE prev_run IS NOT NULL"
    for f in TRACKED_FIELDS
)


def type_mix_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Breweries per normal type in every run (one representative row per id and run)."""
    reps = run_representatives(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", "brewery_type"))
    return reps.groupBy("run_id", normal_type("brewery_type").alias("brewery_type")).agg(
        F.count(F.lit(1)).alias("breweries")
    )


TYPE_MIX_BY_RUN_SQL = _REPS_SQL + """
SELECT run_id,
       CASE WHEN brewery_type IS NULL OR trim(brewery_type) = '' THEN 'unknown' ELSE lower(trim(brewery_type)) END
         AS brewery_type,
       CAST(count(*) AS BIGINT) AS breweries
FROM reps GROUP BY 1, 2
"""
