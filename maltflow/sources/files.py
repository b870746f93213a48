"""Scans and sinks: JSON Lines and Parquet, plain or partitioned.

Sinks create new tables and refuse to write where something already exists,
so they never remove files; replacing a table whole is a new committed
version of a ``SnapshotTable`` (``full_refresh``), after which partitions
absent from the new data are gone from the table.  Readers take a declared
schema so that nothing is inferred on the hot path: a declared schema skips
the inference pass, keeps partition keys such as '01' and '1' apart as text,
and lets an empty table be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# JSON timestamps keep microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _create(df: DataFrame):
    return df.write.mode("errorifexists")


def json_sink(df: DataFrame, path: str) -> None:
    """Writes JSON Lines, writing NULL fields out so no column can vanish."""
    _create(df).option("ignoreNullFields", False).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, failfast: bool = True) -> DataFrame:
    """Reads a JSON Lines folder.  With ``failfast`` a malformed line fails the job;
    without it, the line's text is kept in the column ``_corrupt_record``."""
    reader = (
        spark.read.option("mode", "FAILFAST" if failfast else "PERMISSIVE")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    )
    if schema is not None:
        if not failfast and "_corrupt_record" not in schema.fieldNames():
            schema = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """Derives field names and types from every record of a JSON Lines folder."""
    return spark.read.option("mode", "FAILFAST").json(path).schema


def compact_output(df: DataFrame, files: int) -> DataFrame:
    """Sets the number of output files.  Unlike ``coalesce`` the work upstream
    of the shuffle keeps its parallelism."""
    return df.repartition(files)


def packed(df: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Stores ``df`` in the new folder ``path`` as small as its values allow and reads it back, for a step in
    which one task must read the whole table.

    Many tasks sort the rows, so that repeated values stand together, and write compressed columns; these
    take far less than the same rows in a shuffle.  Adaptive execution splits a hot value of ``by[0]``."""
    _create(df.hint("rebalance", by[0]).sortWithinPartitions(*by)).option("compression", "zstd").parquet(path)
    return parquet_scan(df.sparkSession, path, df.schema)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Writes a new unpartitioned Parquet table."""
    _create(df).parquet(path)


def partitioned_sink(df: DataFrame, path: str, by) -> None:
    """Writes a new Parquet table with one folder per key value.

    The rebalance hint clusters rows by key before the write, so each key gets
    a few large files instead of one small file per task, and adaptive
    execution splits a hot key over several tasks.
    """
    by = [by] if isinstance(by, str) else list(by)
    _create(df.hint("rebalance", *by)).partitionBy(*by).parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads Parquet, partitioned or not; partition keys come back from folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partitioned_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a partitioned Parquet table.  With a schema, keys keep its types
    (text keys such as '01' and '1' stay apart); a filter on a key prunes folders."""
    return parquet_scan(spark, path, schema)


def full_refresh(df: DataFrame, path: str, format: str = "parquet", by=()) -> int:
    """Replaces the table at ``path`` whole with ``df`` as its next committed
    version, optionally partitioned; returns the version."""
    from maltflow.sources.snapshots import SnapshotTable

    by = [by] if isinstance(by, str) else list(by)
    return SnapshotTable(df.sparkSession, path, format).commit(df, by)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files of a table folder (hidden and marker files left out)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            found.append(name)
    return found
