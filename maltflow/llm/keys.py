"""A cheap filter for the rows whose key may be in another, possibly large, set of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, stem: str) -> str:
    """The stem, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def flag_keys(rows: DataFrame, key: str, keys: DataFrame, flag: str, bits: int = 22) -> DataFrame:
    """Adds a flag that is true where the row's key is in ``keys``, and by chance for a few more.

    The keys set bits in a map of 2**bits, stored as at most 2**(bits - 6) masks
    of 64 bits.  That bound holds for any number of keys, so the masks can be
    broadcast, and long texts without a match need no shuffle.  The more keys,
    the more rows are flagged by chance; join the flagged rows with the keys
    where that matters.  Rows with a NULL key are never flagged.  Only a column
    named ``flag`` would be touched: take a name from ``unused_name``."""
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(1 << bits))

    name = keys.columns[0]
    at, word, mask = (unused_name(rows, stem) for stem in ("_slot", "_word", "_mask"))
    masks = keys.where(F.col(name).isNotNull()).select(slot(name).alias("s")).groupBy(
        F.shiftright("s", 6).alias(word)).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias(mask))
    found = F.col(key).isNotNull() & (F.expr(f"getbit({mask}, cast({at} & 63 as int))") == 1)
    return (
        rows.withColumn(at, slot(key))
        .join(F.broadcast(masks), F.shiftright(at, 6) == F.col(word), "left")
        .select(*rows.columns, F.coalesce(found, F.lit(False)).alias(flag))
    )


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, and a few more."""
    flag = unused_name(rows, "_flag")
    return flag_keys(rows, key, keys, flag).where(flag).drop(flag)
