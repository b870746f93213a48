"""Order-dependent steps over long sequences without loading a sequence into one task.

A log file or any other sequence can be very long (one file may hold a third
of all lines), so these helpers never group a whole sequence:

* the previous element comes from an equi-join on (sequence, position - 1);
* a running maximum is computed per block of positions, and the maxima of
  earlier blocks are carried in from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per block for running scans; a block is the largest group one task sorts.
BLOCK = 100_000


def with_previous(df: DataFrame, part, pos: str, cols, prefix: str = "prev_") -> DataFrame:
    """Adds the listed columns of the element at position ``pos - 1`` of the same sequence."""
    part = [part] if isinstance(part, str) else list(part)
    prev = df.select(
        *[F.col(p).alias(f"_k_{p}") for p in part],
        (F.col(pos) + 1).alias("_k_pos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    cond = [df[p] == prev[f"_k_{p}"] for p in part] + [df[pos] == prev["_k_pos"]]
    joined = df.join(prev, cond, "left")
    return joined.drop(*[f"_k_{p}" for p in part], "_k_pos")


def running_max(df: DataFrame, part, pos: str, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Adds ``out``: the maximum of ``value`` over the elements of the same sequence
    at positions up to and including this one (NULL values ignored)."""
    part = [part] if isinstance(part, str) else list(part)
    blocked = df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block)))
    w_local = Window.partitionBy(*part, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumn("_local", F.max(value).over(w_local))
    per_block = blocked.groupBy(*part, "_blk").agg(F.max(value).alias("_bmax"))
    w_carry = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_bmax").over(w_carry)).drop("_bmax")
    cond = [local[p].eqNullSafe(carry[p]) for p in part] + [local["_blk"] == carry["_blk"]]
    joined = local.join(carry, cond, "left").select(local["*"], carry["_carry"])
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_blk", "_local", "_carry")


def exact_median(df: DataFrame, group: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for
    an even count), without gathering a group's values in one task.

    Rows are range-partitioned on (group, value), so a group holding most rows
    is spread over many partitions; each row's rank is its rank inside its
    partition plus the group's row counts in earlier partitions (a small table
    of one row per group and partition).  Only the one or two middle rows of
    each group are kept and averaged."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(group, value).where(F.col(value).isNotNull())
    ranged = rows.repartitionByRange(n_parts, group, value).withColumn("_pid", F.spark_partition_id())
    in_part = Window.partitionBy(group, "_pid")
    # Range boundaries come from sampling, so ranks and counts are taken in one
    # pass and written out before the two uses below.
    local = ranged.select(
        group, value, "_pid",
        F.row_number().over(in_part.orderBy(value)).alias("_local"),
        F.count(F.lit(1)).over(in_part).alias("_n"),
    ).checkpoint()
    per_part = local.select(group, "_pid", "_n").distinct()
    w = Window.partitionBy(group).orderBy("_pid")
    offsets = per_part.select(
        group, "_pid",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    ranked = local.join(offsets, [group, "_pid"]).withColumn("_rank", F.col("_local") + F.col("_before"))
    middle = (F.col("_rank") == F.floor((F.col("_total") + 1) / 2)) | (F.col("_rank") == F.floor(F.col("_total") / 2) + 1)
    return ranked.where(middle).groupBy(group).agg(F.avg(value).alias(out))
