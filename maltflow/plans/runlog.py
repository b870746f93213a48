"""The text run log the layers append to.

Lines have the form ``YYYY-MM-DD HH:MM:SS,mmm - Layer - LEVEL - message``.
Each run writes its own file in the log folder, so runs never touch each
other's logs; the log tables read the folder's files together.  Entries are
kept in memory while a chain runs (a few per layer) and the run's file is
rewritten through Hadoop's file system after each event, so the log lives
next to the tables on whatever storage they use.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.lines: list[str] = []

    @classmethod
    def for_run(cls, spark: SparkSession, folder: str) -> "RunLog":
        """A new log file for one run in the given log folder."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{folder.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}.log")

    def _emit(self, layer: str, level: str, message: str) -> None:
        now = datetime.now(timezone.utc)
        stamp = now.strftime("%Y-%m-%d %H:%M:%S,") + f"{now.microsecond // 1000:03d}"
        self.lines.append(f"{stamp} - {layer} - {level} - {message}")
        logging.getLogger(f"maltflow.{layer}").log(getattr(logging, level), message)
        self._flush()

    def info(self, layer: str, message: str) -> None:
        self._emit(layer, "INFO", message)

    def warning(self, layer: str, message: str) -> None:
        self._emit(layer, "WARNING", message)

    def error(self, layer: str, message: str) -> None:
        self._emit(layer, "ERROR", message)

    def _flush(self) -> None:
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(("\n".join(self.lines) + "\n").encode("utf-8")))
        finally:
            out.close()
