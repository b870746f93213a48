"""Reports over Silver and the newest feed run: distributions, rankings, shares.

Counts are taken per (state, brewery_type) first, so every later step (totals,
windows, pivots) runs on the small aggregated table rather than on rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltflow.functions.text import city_key, normal_type, state_key
from maltflow.operators.aggregate import (
    group_count, order_by_total, pivot_matrix, ranked, row_totals, stacked_series, top_per_group,
)
from maltflow.operators.snapshot import active_breweries, latest_run_id
from maltflow.sources.tables import brewery_feed, silver_breweries


def _cells(spark: SparkSession, root: str) -> DataFrame:
    """Silver counted per (state, brewery_type) as Gold does, NULL states left out."""
    return group_count(silver_breweries(spark, root).where(F.col("state").isNotNull()))


def state_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Long-form state by type distribution with state totals and state positions."""
    cells = _cells(spark, root)
    totals = cells.groupBy("state").agg(F.sum("brewery_count").alias("state_total"))
    positions = ranked(totals, "state_total", "state", "state_position")
    return cells.join(positions, "state").select(
        "state_position", "state", "brewery_type", "brewery_count", "state_total"
    )


STATE_TYPE_REPORT_SQL = """
WITH cells AS (
  SELECT state, brewery_type, count(*) AS brewery_count
  FROM silver_breweries WHERE state IS NOT NULL GROUP BY state, brewery_type
), totals AS (
  SELECT state, sum(brewery_count) AS state_total FROM cells GROUP BY state
), pos AS (
  SELECT state, state_total,
         CAST(row_number() OVER (ORDER BY state_total DESC, state ASC) AS INTEGER) AS state_position
  FROM totals
)
SELECT p.state_position, c.state, c.brewery_type, CAST(c.brewery_count AS BIGINT) AS brewery_count,
       CAST(p.state_total AS BIGINT) AS state_total
FROM cells c JOIN pos p USING (state)
"""


def state_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide report: one row per state, one count column per brewery type, a total,
    largest state first.

    Types are merged over case and blank variants ('Micro ', 'micro') so each
    type gets one readable column; missing cells stay NULL."""
    silver = silver_breweries(spark, root).where(F.col("state").isNotNull())
    cells = group_count(silver.withColumn("brewery_type", normal_type("brewery_type")))
    wide = pivot_matrix(cells, "state", "brewery_type", "brewery_count", reserved=("total",))
    types = [c for c in wide.columns if c != "state"]
    return order_by_total(row_totals(wide, types, "total"), "total", "state")


def stacked_segments(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of each type's segment in each state's stacked bar."""
    return stacked_series(_cells(spark, root))


STACKED_SEGMENTS_SQL = """
WITH cells AS (
  SELECT state, brewery_type, CAST(count(*) AS BIGINT) AS brewery_count
  FROM silver_breweries WHERE state IS NOT NULL GROUP BY state, brewery_type
)
SELECT state, brewery_type, brewery_count,
       CAST(sum(brewery_count) OVER (PARTITION BY state ORDER BY brewery_type
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - brewery_count AS BIGINT) AS y_start,
       CAST(sum(brewery_count) OVER (PARTITION BY state ORDER BY brewery_type
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS y_end
FROM cells
"""


def state_totals_ranked(spark: SparkSession, root: str) -> DataFrame:
    """All states by their number of Silver rows, largest first, with positions."""
    totals = group_count(silver_breweries(spark, root).where(F.col("state").isNotNull()), ["state"], "total")
    return ranked(totals, "total", "state", "position").select("position", "state", "total")


STATE_TOTALS_RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS position,
       state, CAST(count(*) AS BIGINT) AS total
FROM silver_breweries WHERE state IS NOT NULL GROUP BY state
"""


def type_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each brewery type within each state's Silver rows."""
    cells = _cells(spark, root)
    w = Window.partitionBy("state")
    return cells.withColumn("share", F.col("brewery_count") / F.sum("brewery_count").over(w))


TYPE_SHARE_BY_STATE_SQL = """
SELECT state, brewery_type, CAST(count(*) AS BIGINT) AS brewery_count,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM silver_breweries WHERE state IS NOT NULL GROUP BY state, brewery_type
"""


def state_type_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (state, type), subtotals per state and a grand total, told apart by level."""
    silver = silver_breweries(spark, root)
    rolled = silver.rollup("state", "brewery_type").agg(
        F.count(F.lit(1)).alias("brewery_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "state_type").when(F.col("_gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "brewery_type", "brewery_count")


STATE_TYPE_ROLLUP_SQL = """
SELECT CASE grouping(state, brewery_type) WHEN 0 THEN 'state_type' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, brewery_type, CAST(count(*) AS BIGINT) AS brewery_count
FROM silver_breweries GROUP BY ROLLUP (state, brewery_type)
"""


def gold_by_country_state_type(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts that keep same-named states of different countries apart."""
    return group_count(silver_breweries(spark, root), ["country", "state", "brewery_type"])


GOLD_BY_COUNTRY_STATE_TYPE_SQL = """
SELECT country, state, brewery_type, CAST(count(*) AS BIGINT) AS brewery_count
FROM silver_breweries GROUP BY country, state, brewery_type
"""


def normalized_gold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts after merging spelling variants of state and brewery type."""
    silver = silver_breweries(spark, root).select(
        state_key("state").alias("state_key"), normal_type("brewery_type").alias("brewery_type")
    )
    return group_count(silver, ["state_key", "brewery_type"])


def flag_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of Silver rows flagged with missing critical fields, per state."""
    return (
        silver_breweries(spark, root).groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("missing_critical_fields").alias("flagged"))
        .withColumn("flagged_share", F.col("flagged") / F.col("rows"))
    )


FLAG_RATE_BY_STATE_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE missing_critical_fields) AS BIGINT) AS flagged,
       count(*) FILTER (WHERE missing_critical_fields) / count(*) AS flagged_share
FROM silver_breweries GROUP BY state
"""


def distinct_cities_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct cities per state, as written and after normalizing the text.

    Both counts come from one pass over distinct (state, city) pairs, so a
    state holding most rows is reduced map-side before the shuffle."""
    pairs = silver_breweries(spark, root).select("state", "city").where(F.col("city").isNotNull()).distinct()
    states = silver_breweries(spark, root).select("state").distinct()
    counted = pairs.withColumn("_key", city_key("city")).groupBy("state").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_distinct("_key").alias("city_keys"),
    )
    return (
        states.join(counted, states["state"].eqNullSafe(counted["state"]), "left")
        .select(
            states["state"],
            F.coalesce("cities", F.lit(0)).alias("cities"),
            F.coalesce("city_keys", F.lit(0)).alias("city_keys"),
        )
    )


def top_states_by_breweries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n states with the most active breweries in the newest run."""
    active = active_breweries(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", "state"))
    counts = group_count(active.where(F.col("state").isNotNull()), ["state"], "breweries")
    top = counts.orderBy(F.desc("breweries"), F.asc("state")).limit(n)
    return ranked(top, "breweries", "state", "rank").select("rank", "state", "breweries")


TOP_STATES_BY_BREWERIES_SQL = """
WITH latest AS (SELECT * FROM brewery_feed WHERE run_id = (SELECT max(run_id) FROM brewery_feed)),
active AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) rn FROM latest)
  WHERE rn = 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS rank,
         state, CAST(count(*) AS BIGINT) AS breweries
  FROM active WHERE state IS NOT NULL GROUP BY state
) WHERE rank <= 10
"""


def top_cities_per_state(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n cities with the most active breweries in each state."""
    active = active_breweries(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", "state", "city"))
    counts = group_count(
        active.where(F.col("state").isNotNull() & F.col("city").isNotNull()), ["state", "city"], "breweries"
    )
    return top_per_group(counts, "state", "breweries", "city", n).select("state", "rank", "city", "breweries")


TOP_CITIES_PER_STATE_SQL = """
WITH latest AS (SELECT * FROM brewery_feed WHERE run_id = (SELECT max(run_id) FROM brewery_feed)),
active AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) rn FROM latest)
  WHERE rn = 1
), counts AS (
  SELECT state, city, count(*) AS breweries FROM active
  WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
)
SELECT state, rank, city, breweries FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY breweries DESC, city) AS INTEGER) AS rank,
         city, CAST(breweries AS BIGINT) AS breweries
  FROM counts
) WHERE rank <= 3
"""


NORMALIZED_GOLD_COUNTS_SQL = """
SELECT nullif(lower(regexp_replace(nfc_normalize(state), '^\\s+|\\s+$', '', 'g')), '') AS state_key,
       coalesce(nullif(lower(regexp_replace(brewery_type, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS brewery_type,
       CAST(count(*) AS BIGINT) AS brewery_count
FROM silver_breweries GROUP BY 1, 2
"""

DISTINCT_CITIES_PER_STATE_SQL = """
SELECT state, CAST(count(DISTINCT city) AS BIGINT) AS cities,
       CAST(count(DISTINCT nullif(lower(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g')), '')) AS BIGINT)
         AS city_keys
FROM silver_breweries GROUP BY state
"""


def gold_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the newest stored state by type matrix, largest state first.

    Reads stored Gold only: counts of several writers add up, absent cells are
    NULL.  The driver sees one row per distinct type."""
    gold = spark.read.parquet(f"{root}/gold_runs.parquet")
    newest = gold.where((F.col("run_id") == F.lit(latest_run_id(gold))) & F.col("state").isNotNull())
    cells = newest.groupBy("state", "brewery_type").agg(F.sum("brewery_count").alias("brewery_count"))
    types = [F.lit(r[0]) for r in cells.select("brewery_type").distinct().collect()]
    states = cells.groupBy("state").agg(
        F.sum("brewery_count").alias("state_total"),
        F.map_from_entries(F.collect_list(F.struct("brewery_type", "brewery_count"))).alias("_counts"))
    return (
        ranked(states, "state_total", "state", "state_position")
        .withColumn("brewery_type", F.explode(F.array(*types).cast("array<string>")))
        .select("state_position", "state", "brewery_type",
                F.try_element_at("_counts", "brewery_type").alias("brewery_count"), "state_total")
    )


GOLD_DISTRIBUTION_REPORT_SQL = """
WITH newest AS (
  SELECT * FROM gold_runs WHERE run_id = (SELECT max(run_id) FROM gold_runs) AND state IS NOT NULL
), totals AS (
  SELECT state, CAST(sum(brewery_count) AS BIGINT) AS state_total FROM newest GROUP BY state
), placed AS (
  SELECT *, CAST(row_number() OVER (ORDER BY state_total DESC, state) AS INTEGER) AS state_position FROM totals
), cells AS (
  SELECT state, brewery_type, CAST(sum(brewery_count) AS BIGINT) AS brewery_count FROM newest GROUP BY state, brewery_type
)
SELECT state_position, placed.state, types.brewery_type, brewery_count, state_total
FROM placed CROSS JOIN (SELECT DISTINCT brewery_type FROM newest) types
LEFT JOIN cells ON cells.state = placed.state AND cells.brewery_type = types.brewery_type
"""
