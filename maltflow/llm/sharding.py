"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_shards(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are ranged over partitions in the given order.  Each partition's total
    size gives the partitions their global offsets (one number per partition is
    all the driver sees), and a row goes to the shard whose equal share of the
    total holds the middle of the row.  A shard therefore differs from an equal
    share by less than one row's size at either end.

    Columns already named shard or slot are replaced.  NULL sizes count as 0, NULLs sort first, rows equal in the order columns may
    swap places, and an empty table stays empty.  The ordered rows are
    checkpointed, since their partitions must stay the same from the totals to
    the cuts."""
    rows = rows.drop("shard", "slot")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    amount = F.coalesce(F.col(size).cast("long"), F.lit(0))
    totals = ranged.groupBy("_part").agg(F.sum(amount).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    before, whole, count = {}, 0, 0
    for total in sorted(totals, key=lambda t: t["_part"]):
        before[total["_part"]] = (whole, count)
        whole, count = whole + total["bytes"], count + total["rows"]

    names = [*rows.columns, "shard", "_place"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = place_in_all = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if offset is None:
                offset, place_in_all = before[batch.column("_part")[0].as_py()]
            sizes = batch.column("_size").to_numpy()
            ends = offset + np.cumsum(sizes)
            middle = ends - sizes / 2
            shard = np.minimum((middle * shards / max(whole, 1)).astype(np.int32), shards - 1)
            places = place_in_all + np.arange(len(sizes))
            offset, place_in_all = int(ends[-1]), place_in_all + len(sizes)
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("_part", "_size")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(shard, pa.int32()), pa.array(places, pa.int64())],
                names)

    schema = rows.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("_place")).schema
    placed = ranged.withColumn("_size", amount).mapInArrow(place, schema)
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))  # one row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("_place") - F.col("_start")).alias("slot"))
