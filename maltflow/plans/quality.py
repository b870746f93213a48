"""Quality jobs over the landed feed: profiles, rule checks, copies, audits, text forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltflow.functions.geo import coordinate_class
from maltflow.functions.text import national_phone, phone_digits, state_key, web_host
from maltflow.functions.times import parse_updated_at, seconds_between
from maltflow.operators.quality import (
    broken_rules, column_profile as profile_columns, conflicting_contents, exact_copies,
    null_profile_by_run as nulls_by_run,
)
from maltflow.operators.snapshot import current_rows, run_sequence
from maltflow.session import fresh_folder
from maltflow.sources.files import parquet_scan
from maltflow.sources.tables import CRITICAL_FIELDS, brewery_feed


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze column: rows, NULLs, empty strings, distinct values, longest text."""
    return profile_columns(brewery_feed(spark, root))


def null_profile_by_run(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of each critical field in every landed run."""
    return nulls_by_run(brewery_feed(spark, root), CRITICAL_FIELDS)


NULL_PROFILE_BY_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({f}) AS BIGINT) AS null_count FROM brewery_feed GROUP BY run_id"
    for f in CRITICAL_FIELDS
)


def quarantine_records(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Splits Bronze rows by the record rules in one write.

    Rows are written once, partitioned by whether they break a rule; the
    ``quarantined=true`` folder holds broken rows with their reasons, the
    ``quarantined=false`` folder the rows passed on unchanged.  Returns both
    tables as read back."""
    tagged = feed.withColumn("reasons", broken_rules()).withColumn("quarantined", F.size("reasons") > 0)
    tagged.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    # One table with a partition filter: either folder may be absent.
    stored = parquet_scan(spark_of(feed), path, tagged.schema)
    bad, good = stored.where("quarantined"), stored.where("not quarantined")
    return bad.drop("quarantined"), good.drop("quarantined", "reasons")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def bronze_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that break a record rule, with every rule each one breaks."""
    path = fresh_folder(spark, "quarantine")
    bad, _ = quarantine_records(brewery_feed(spark, root), path)
    return bad.select("id", "run_id", "page", "reasons")


BRONZE_RECORD_QUARANTINE_SQL = """
SELECT id, run_id, page, reasons FROM (
  SELECT id, run_id, page, list_filter([
    CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'bad_id' END,
    CASE WHEN state IS NULL OR regexp_full_match(state, '\\s*') THEN 'no_state' END,
    CASE WHEN name IS NULL OR regexp_full_match(name, '\\s*') THEN 'no_name' END,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND ((latitude = 0 AND longitude = 0)
         OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) THEN 'bad_coordinates' END,
    CASE WHEN postal_code IS NOT NULL AND NOT regexp_full_match(trim(postal_code), '[0-9]{5}(-[0-9]{4})?')
         THEN 'bad_postal_code' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM brewery_feed
) WHERE len(reasons) > 0
"""


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows landed more than once, named by id, run_id and page, with copies."""
    return exact_copies(brewery_feed(spark, root))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT id, run_id, page, CAST(count(*) AS BIGINT) AS copies
FROM brewery_feed GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
            "postal_code, country, longitude, latitude, phone, website_url, state, street, updated_at, run_id, page, "
            "fetched_at")


def conflicting_ids_within_run(spark: SparkSession, root: str) -> DataFrame:
    """Brewery ids delivered with different contents within one run."""
    return conflicting_contents(brewery_feed(spark, root))


def run_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run: rows, distinct rows and ids, pages, repeated and late pages, time range.

    Rows are first counted per distinct row (one shuffle with map-side
    combining); every later step works on those counts."""
    feed = brewery_feed(spark, root)
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_page = distinct_rows.groupBy("run_id", "page").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    runs = per_page.groupBy("run_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("rows") > F.col("distinct_rows")).alias("repeated_pages"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    ids = distinct_rows.select("run_id", "id").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_ids"))
    seq = run_sequence(feed).select("run_id", "next_run_id")
    next_start = runs.select(F.col("run_id").alias("next_run_id"), F.col("first_fetched_at").alias("_next_first"))
    page_next = per_page.join(seq, "run_id").join(next_start, "next_run_id", "left")
    late = page_next.groupBy("run_id").agg(
        F.count_if(F.col("_next_first").isNotNull() & (F.col("first_fetched_at") >= F.col("_next_first"))).alias("late_pages")
    )
    return (
        runs.join(ids, "run_id").join(late, "run_id")
        .select("run_id", "rows", "distinct_rows", "distinct_ids", "pages", "repeated_pages", "late_pages",
                "first_fetched_at", "last_fetched_at")
    )


RUN_LANDING_AUDIT_SQL = """
WITH d AS (
  SELECT run_id, page, id, fetched_at, count(*) AS n FROM brewery_feed
  GROUP BY id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
           longitude, latitude, phone, website_url, state, street, updated_at, run_id, page, fetched_at
), p AS (
  SELECT run_id, page, sum(n) AS rows, count(*) AS drows, min(fetched_at) AS f0, max(fetched_at) AS f1
  FROM d GROUP BY run_id, page
), r AS (
  SELECT run_id, sum(rows) AS rows, sum(drows) AS drows, count(*) AS pages,
         count(*) FILTER (WHERE rows > drows) AS rep, min(f0) AS f0, max(f1) AS f1
  FROM p GROUP BY run_id
), nx AS (
  SELECT run_id, lead(f0) OVER (ORDER BY run_id) AS next_f0 FROM r
)
SELECT r.run_id, CAST(r.rows AS BIGINT) AS rows, CAST(r.drows AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT id) FROM brewery_feed b WHERE b.run_id = r.run_id) AS BIGINT) AS distinct_ids,
       CAST(r.pages AS BIGINT) AS pages, CAST(r.rep AS BIGINT) AS repeated_pages,
       CAST((SELECT count(*) FROM p WHERE p.run_id = r.run_id AND nx.next_f0 IS NOT NULL AND p.f0 >= nx.next_f0) AS BIGINT)
         AS late_pages,
       r.f0 AS first_fetched_at, r.f1 AS last_fetched_at
FROM r JOIN nx USING (run_id)
"""


def state_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """States written in several ways (case, blanks, Unicode form) that share a key.

    Rows are reduced to one per exact state text before the key is computed,
    so the normalization runs once per distinct spelling."""
    feed = brewery_feed(spark, root).where(F.col("state").isNotNull())
    per_text = feed.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")
    ).withColumn("state_key", state_key("state"))
    w = Window.partitionBy("state_key")
    return (
        per_text.where(F.col("state_key").isNotNull())
        .withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .select("state_key", "state", "rows", "ids")
    )


def phone_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct phone text reduced to a ten-digit national number, with validity."""
    per_phone = (
        brewery_feed(spark, root).where(F.col("phone").isNotNull())
        .groupBy("phone").agg(F.count_distinct("id").alias("breweries"))
    )
    return per_phone.select(
        "phone",
        phone_digits("phone").alias("digits"),
        national_phone("phone").alias("national"),
        national_phone("phone").isNotNull().alias("valid"),
        "breweries",
    )


PHONE_NORMALIZATION_SQL = """
WITH p AS (
  SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, count(DISTINCT id) AS breweries
  FROM brewery_feed WHERE phone IS NOT NULL GROUP BY phone
)
SELECT phone, digits,
       CASE WHEN length(digits) = 10 THEN digits
            WHEN length(digits) = 11 AND starts_with(digits, '0') THEN substr(digits, 2) END AS national,
       (length(digits) = 10 OR (length(digits) = 11 AND starts_with(digits, '0'))) AS valid,
       CAST(breweries AS BIGINT) AS breweries
FROM p
"""

_CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id DESC, fetched_at DESC, page DESC) AS rn
    FROM brewery_feed
  ) WHERE rn = 1
)
"""


def website_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Breweries per web host of their current website."""
    cur = current_rows(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", "website_url"))
    return (
        cur.select(web_host("website_url").alias("host"), "id").where(F.col("host").isNotNull())
        .groupBy("host").agg(F.count(F.lit(1)).alias("breweries"))
    )


WEBSITE_HOST_COUNTS_SQL = _CURRENT_SQL + """
, h AS (
  SELECT id, regexp_extract(
           regexp_replace(regexp_replace(lower(regexp_replace(website_url, '^\\s+|\\s+$', '', 'g')), '^https?://', ''),
                          '^www\\.', ''),
           '^([^/?#:]*)', 1) AS host
  FROM cur WHERE website_url IS NOT NULL
)
SELECT host, CAST(count(*) AS BIGINT) AS breweries FROM h WHERE host <> '' GROUP BY host
"""


def coordinate_quality_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Current coordinates classed valid, missing, zero or out of range, per state."""
    cur = current_rows(brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", "state", "latitude", "longitude"))
    return (
        cur.select("state", coordinate_class().alias("class"))
        .groupBy("state", "class").agg(F.count(F.lit(1)).alias("breweries"))
    )


COORDINATE_QUALITY_BY_STATE_SQL = _CURRENT_SQL + """
SELECT state,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            ELSE 'valid' END AS class,
       CAST(count(*) AS BIGINT) AS breweries
FROM cur GROUP BY 1, 2
"""


def updated_at_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct updated_at text with its UTC instant (NULL when unreadable) and rows.

    Texts are counted first, so each distinct text is parsed once."""
    per_text = (
        brewery_feed(spark, root).where(F.col("updated_at").isNotNull())
        .groupBy("updated_at").agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_text.select("updated_at", parse_updated_at("updated_at").alias("updated_ts"), "rows")


def approx_distinct_breweries_per_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per state (HyperLogLog++, 1% relative standard deviation).

    Repeated rows and runs hash to the same registers, so they do not inflate it."""
    return brewery_feed(spark, root).groupBy("state").agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def approx_staleness_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile, per state, of the days between a
    record's last change and its fetch."""
    feed = brewery_feed(spark, root).select("state", "fetched_at", parse_updated_at("updated_at").alias("_ts"))
    days = feed.where(F.col("_ts").isNotNull()).select(
        "state", (seconds_between("fetched_at", "_ts") / F.lit(86400.0)).alias("_days")
    )
    q = F.percentile_approx("_days", [0.5, 0.9], accuracy)
    return days.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "state", "rows", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")
    )


def run_page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Page numbers missing from each landed run, between page 1 and the run's last
    landed page: pages that were fetched but never landed."""
    pages = brewery_feed(spark, root).select("run_id", "page").distinct()
    bounds = pages.groupBy("run_id").agg(F.max("page").alias("last_page"), F.count(F.lit(1)).alias("landed_pages"))
    expected = bounds.select("run_id", F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page"))
    missing = expected.join(pages, ["run_id", "page"], "left_anti").groupBy("run_id").agg(
        F.array_sort(F.collect_list("page")).alias("missing_pages")
    )
    return bounds.join(missing, "run_id", "left").select(
        "run_id", "last_page", "landed_pages",
        F.coalesce("missing_pages", F.array().cast("array<int>")).alias("missing_pages"),
    )


RUN_PAGE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT run_id, page FROM brewery_feed),
b AS (SELECT run_id, max(page) AS last_page, count(*) AS landed_pages FROM p GROUP BY run_id),
e AS (SELECT run_id, unnest(range(1, last_page + 1)) AS page FROM b)
SELECT b.run_id, b.last_page, CAST(b.landed_pages AS BIGINT) AS landed_pages,
       coalesce((SELECT list_sort(list(CAST(e.page AS INTEGER))) FROM e WHERE e.run_id = b.run_id
                 AND NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = e.run_id AND p.page = e.page)), []) AS missing_pages
FROM b
"""


def _profile_sql() -> str:
    from maltflow.sources.tables import BREWERY_FEED_SCHEMA

    parts = []
    for f in BREWERY_FEED_SCHEMA.fields:
        text = f.dataType.simpleString() == "string"
        empty = f"count(*) FILTER (WHERE regexp_full_match({f.name}, '\\s*'))" if text else "0"
        longest = f"max(length({f.name}))" if text else "NULL"
        parts.append(
            f"SELECT '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({f.name}) AS BIGINT) AS nulls, CAST({empty} AS BIGINT) AS empty, "
            f"CAST(count(DISTINCT {f.name}) AS BIGINT) AS distinct_values, CAST({longest} AS INTEGER) AS max_length "
            f"FROM brewery_feed"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

CONFLICTING_IDS_WITHIN_RUN_SQL = """
WITH contents AS (
  SELECT DISTINCT id, run_id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
         country, longitude, latitude, phone, website_url, state, street, updated_at
  FROM brewery_feed
), conflicts AS (SELECT id, run_id, count(*) AS contents FROM contents GROUP BY id, run_id HAVING count(*) > 1)
SELECT c.id, c.run_id, CAST(c.contents AS BIGINT) AS contents,
       (SELECT list_sort(list(DISTINCT page)) FROM brewery_feed b WHERE b.id = c.id AND b.run_id = c.run_id) AS pages
FROM conflicts c
"""

STATE_SPELLING_VARIANTS_SQL = """
WITH texts AS (
  SELECT state, nullif(lower(regexp_replace(nfc_normalize(state), '^\\s+|\\s+$', '', 'g')), '') AS state_key,
         count(*) AS rows, count(DISTINCT id) AS ids
  FROM brewery_feed WHERE state IS NOT NULL GROUP BY state
)
SELECT state_key, state, CAST(rows AS BIGINT) AS rows, CAST(ids AS BIGINT) AS ids
FROM texts WHERE state_key IN (SELECT state_key FROM texts GROUP BY state_key HAVING count(*) >= 2)
"""

UPDATED_AT_PARSING_SQL = """
SELECT updated_at,
       CASE WHEN regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?Z?')
              OR regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN CAST(try_strptime(substr(updated_at, 1, 10) || ' ' || substr(updated_at, 12, 8) || '.'
                      || coalesce(nullif(regexp_extract(updated_at, '\\.(\\d{3})', 1), ''), '000'),
                      '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMPTZ) END AS updated_ts,
       CAST(count(*) AS BIGINT) AS rows
FROM brewery_feed WHERE updated_at IS NOT NULL GROUP BY updated_at
"""


def _median(values: F.Column) -> F.Column:
    """The middle of an array of numbers, or the mean of the two middle ones; NULL where it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def missing_field_jumps(spark: SparkSession, root: str, spreads: float = 3.0, slack: float = 0.05) -> DataFrame:
    """Share of NULLs of each critical field in every run, against the median and spread of earlier runs.

    Shares come from one pass; what follows works on one row per run and field."""
    shares = brewery_feed(spark, root).groupBy("run_id").agg(
        *[(F.count_if(F.col(f).isNull()) / F.count(F.lit(1))).alias(f) for f in CRITICAL_FIELDS])
    rows = shares.unpivot("run_id", CRITICAL_FIELDS, "field", "null_share")
    earlier = Window.partitionBy("field").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_earlier", F.collect_list("null_share").over(earlier))
    rows = rows.withColumn("usual_share", _median(F.col("_earlier")))
    rows = rows.withColumn("spread", _median(F.transform("_earlier", lambda x: F.abs(x - F.col("usual_share")))))
    jumped = F.col("null_share") > F.col("usual_share") + spreads * F.col("spread") + slack
    return rows.withColumn("jumped", F.coalesce(jumped, F.lit(False))).drop("_earlier")


MISSING_FIELD_JUMPS_SQL = "WITH shares AS (" + " UNION ALL ".join(
    f"SELECT run_id, '{f}' AS field, (count(*) - count({f})) / count(*) AS null_share FROM brewery_feed GROUP BY run_id"
    for f in CRITICAL_FIELDS) + """), usual AS (
  SELECT a.run_id, a.field, a.null_share, median(b.null_share) AS usual_share
  FROM shares a LEFT JOIN shares b ON a.field = b.field AND b.run_id < a.run_id GROUP BY ALL
), spreads AS (
  SELECT a.run_id, a.field, a.null_share, a.usual_share, median(abs(b.null_share - a.usual_share)) AS spread
  FROM usual a LEFT JOIN shares b ON a.field = b.field AND b.run_id < a.run_id GROUP BY ALL
)
SELECT *, coalesce(null_share > usual_share + 3 * spread + 0.05, false) AS jumped FROM spreads
"""
