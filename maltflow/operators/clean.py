"""Row-level cleaning steps of the Silver layer.

The order matters and is kept by ``refine``: the completeness flag is set on
the raw record, before rows are dropped or types defaulted, so a record whose
type was defaulted to 'unknown' stays flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltflow.functions.columns import any_null, as_column
from maltflow.sources.tables import CRITICAL_FIELDS


def null_rows(df: DataFrame, field: str) -> DataFrame:
    """Rows where a field is NULL; an empty string is not NULL."""
    return df.where(F.isnull(field))


def flag_incomplete(df: DataFrame, fields=CRITICAL_FIELDS, name: str = "missing_critical_fields") -> DataFrame:
    """Adds a boolean that is true when any listed field is NULL; drops nothing."""
    return df.withColumn(name, any_null(fields))


def require_fields(df: DataFrame, fields=("state",)) -> DataFrame:
    """Drops rows where a required field is NULL (NaN and '' are kept)."""
    fields = [fields] if isinstance(fields, str) else list(fields)
    cond = None
    for f in fields:
        c = F.isnotnull(f)
        cond = c if cond is None else cond & c
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replaces NULL with a constant, in place."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stamp_ingestion(df: DataFrame, name: str = "ingestion_date", at=None) -> DataFrame:
    """Adds one processing timestamp shared by all rows (the given one, if any)."""
    value: Column = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def refine(df: DataFrame, at=None, critical=CRITICAL_FIELDS, required=("state",),
           defaults=None, partition_by: str = "state") -> DataFrame:
    """Bronze to Silver rows: flag, drop rows without state, default the type, stamp.

    The partition key moves last, where a partitioned table returns it."""
    defaults = {"brewery_type": "unknown"} if defaults is None else defaults
    out = stamp_ingestion(fill_defaults(require_fields(flag_incomplete(df, critical), required), defaults), at=at)
    cols = [c for c in out.columns if c != partition_by] + [partition_by]
    return out.select(*cols)


def blank_to_null(c) -> Column:
    """'' becomes NULL, as a partition folder name cannot be empty."""
    c = as_column(c)
    return F.when(c != "", c)
