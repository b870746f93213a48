"""The run log as tables: entries, runs of each layer, errors, repeats, templates.

A log line is an *entry* when, after one trailing carriage return is dropped,
it reads ``YYYY-MM-DD HH:MM:SS,mmm - Layer - LEVEL - message`` with a non-empty
layer free of ' - ' and a level among DEBUG, INFO, WARNING, ERROR and
CRITICAL; the message is the rest and may itself contain ' - '.  Times are
read as UTC and are NULL when they name no real calendar time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.functions.text import trim_space
from maltflow.functions.times import LOG_TIME, parse_log_time
from maltflow.operators.sequence import running_max, with_previous

# Log levels an entry can carry.
LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]

ENTRY_PATTERN = rf"(?s)^({LOG_TIME}) - ((?:(?! - ).)+) - ({'|'.join(LEVELS)}) - (.*)$"

LINE_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def drop_carriage_return(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds text (carriage return dropped), is_entry, is_blank, time_text, ts,
    layer, level and message (the last five NULL for non-entries)."""
    text = drop_carriage_return(F.col("line"))
    out = lines.withColumn("text", text).withColumn("is_entry", F.col("text").rlike(ENTRY_PATTERN))
    part = lambda i: F.when(F.col("is_entry"), F.regexp_extract("text", ENTRY_PATTERN, i))
    return (
        out.withColumn("is_blank", trim_space("text") == "")
        .withColumn("time_text", part(1))
        .withColumn("ts", parse_log_time(F.col("time_text")))
        .withColumn("layer", part(2))
        .withColumn("level", part(3))
        .withColumn("message", part(4))
    )


def log_entries(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: entries split into ts, layer, level, message;
    other lines keep their text as the message."""
    parsed = parse_lines(lines).where(~F.col("is_blank"))
    return parsed.select(
        "log_file", "line_no", "ts", "layer", "level",
        F.when(F.col("is_entry"), F.col("message")).otherwise(F.col("text")).alias("message"),
    )


def level_counts_by_day(lines: DataFrame) -> DataFrame:
    """Entries with a real time, per (day, layer, level)."""
    e = parse_lines(lines).where(F.col("is_entry") & F.col("ts").isNotNull())
    return e.groupBy(F.to_date(F.substring("time_text", 1, 10)).alias("day"), "layer", "level").agg(
        F.count(F.lit(1)).alias("entries")
    )


def layer_runs(lines: DataFrame) -> DataFrame:
    """Runs of each layer: an entry whose message contains 'started' opens a run
    that holds the layer's entries up to its next opening entry.

    Only entries with a real time count, and of consecutive identical lines
    only the first."""
    parsed = with_previous(parse_lines(lines), "log_file", "line_no", ["line"])
    counted = parsed.where(
        F.col("is_entry") & F.col("ts").isNotNull()
        & (F.col("prev_line").isNull() | (F.col("prev_line") != F.col("line")))
    )
    opens = counted.withColumn("_open", F.when(F.col("message").contains("started"), F.col("line_no")))
    runs = running_max(opens, ["log_file", "layer"], "line_no", "_open", "start_line_no").where(
        F.col("start_line_no").isNotNull()
    )
    return runs.groupBy("log_file", "layer", "start_line_no").agg(
        F.min_by("ts", "line_no").alias("started_at"),
        F.max_by("ts", "line_no").alias("ended_at"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
    ).withColumn("failed", F.col("errors") > 0).select(
        "log_file", "layer", "start_line_no", "started_at", "ended_at", "entries", "errors", "failed"
    )


def error_events(lines: DataFrame) -> DataFrame:
    """ERROR entries with their continuation lines (following lines that are
    neither entries nor blank) joined by line feeds."""
    parsed = parse_lines(lines)
    stops = parsed.withColumn("_stop", F.when(F.col("is_entry") | F.col("is_blank"), F.col("line_no")))
    scanned = running_max(stops, "log_file", "line_no", "_stop", "_owner")
    errors = parsed.where(F.col("is_entry") & (F.col("level") == "ERROR"))
    follow = scanned.where(F.col("_stop").isNull() & F.col("_owner").isNotNull()).groupBy("log_file", "_owner").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_more")
    )
    joined = errors.join(
        follow, (errors["log_file"] == follow["log_file"]) & (errors["line_no"] == follow["_owner"]), "left"
    )
    more = F.coalesce(F.transform(F.col("_more"), lambda x: x["text"]), F.array().cast("array<string>"))
    return joined.select(
        errors["log_file"], errors["line_no"], "ts", "layer",
        F.array_join(F.concat(F.array(F.col("message")), more), "\n").alias("message"),
        (F.size(more) + 1).cast("int").alias("lines"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Stretches of at least two consecutive non-blank lines with equal text."""
    parsed = with_previous(parse_lines(lines), "log_file", "line_no", ["line"]).where(~F.col("is_blank"))
    starts = parsed.withColumn(
        "_start",
        F.when(F.col("prev_line").isNull() | (F.col("prev_line") != F.col("line")), F.col("line_no")),
    )
    stretched = running_max(starts, "log_file", "line_no", "_start", "first_line_no")
    return (
        stretched.groupBy("log_file", "first_line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("line").alias("line"))
        .where(F.col("copies") >= 2)
    )


def message_template(c) -> F.Column:
    """Quoted texts become '<s>' and runs of digits '<n>'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, r"'[^']*'", "<s>"), r"[0-9]+", "<n>")


def message_templates(lines: DataFrame) -> DataFrame:
    """Entries per (layer, level, template) with the first and last real time."""
    e = parse_lines(lines).where("is_entry")
    return e.groupBy("layer", "level", message_template("message").alias("template")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def log_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reads text log files into (log_file, line_no, line); a missing path gives no rows.

    A large file is read by many tasks, a stretch each.  A line's number is its
    place in its stretch plus the lines of the stretches before it, so one row per
    stretch is brought together and the lines stay where they were read.  Only a
    line feed ends a line."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], LINE_SCHEMA)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line"),
    )
    stretches = lines.groupBy("log_file", "_start").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("log_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stretches.select(
        "log_file", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    )
    return lines.join(shifts, ["log_file", "_start"]).select(
        "log_file", (F.col("_place") + F.col("_shift")).alias("line_no"), "line"
    )


def write_merged(lines: DataFrame, folder: str) -> None:
    """Writes the lines of many log files as one text file in order of time.

    A line that does not start with a real time goes with the nearest earlier line
    of its file that does; lines before any such line come first.  Equal times are
    ordered by file, line number and line id.  One file has one writer, so the last
    sort runs in a single task, which spills to disk."""
    time = parse_log_time(F.substring("line", 1, 23))
    own = lines.withColumn("_own", F.when(time.isNotNull(), F.struct("line_no", time.alias("at"))))
    timed = running_max(own, "log_file", "line_no", "_own", "_last")
    order = [F.asc_nulls_first("_last.at"), "log_file", "line_no", "line_id"]
    timed.repartition(1).sortWithinPartitions(*order).select("line").write.mode("errorifexists").text(folder)
