"""Removal of passages that repeat earlier documents, by matching hashed word windows.

Windows meet their equals in buckets chosen by the least word group inside
them, so that neighbouring windows mostly share a bucket; those seen in an
earlier document stay, consecutive ones with the same source are merged, and
each span is checked against the words at its source before it is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltflow.llm import repeats, words


def _edges(docs: DataFrame, doc_id: str, text: str, size: int, buckets: int) -> DataFrame:
    group = size // 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = repeats.Windows(buckets)
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                part = batch.slice(begin, end - begin)
                found = words.Words(part.column(text))
                hashes = found.hashes()
                keys, at = words.windows(hashes, found.first, size)
                if not len(at):
                    continue
                # The least group hash in each window, over all its places.
                groups, _ = words.windows(hashes, np.array([0, len(hashes)]), group)
                least = groups[at]
                for shift in range(1, size - group + 1):
                    np.minimum(least, groups[at + shift], out=least)
                row = np.searchsorted(found.first, at, side="right") - 1
                yield from out.add(keys, part.column(doc_id).to_numpy()[row], at - found.first[row], words.mix(least))
        yield from out.flush()

    return docs.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(run, repeats.Windows.schema)


def compact_paths(pieces: DataFrame) -> DataFrame:
    """Joins pieces of a document that continue each other in the same source."""
    order = Window.partitionBy("doc").orderBy("place", "source")
    along = F.col("place") - F.col("source_place")
    follows = (
        (F.lag("source").over(order) == F.col("source")) & (F.lag(along).over(order) == along)
        & (F.lag(F.col("place") + F.col("n")).over(order) == F.col("place"))
    )
    path = F.sum(F.when(F.col("_follows"), 0).otherwise(1)).over(order)
    return pieces.withColumn("_follows", follows).withColumn("_path", path).groupBy("doc", "_path").agg(
        F.min("place").alias("place"), F.sum("n").cast("int").alias("n"),
        F.min("source").alias("source"), F.min("source_place").alias("source_place")).drop("_path")


def source_hashes(spans: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, lower: bool = False) -> DataFrame:
    """Adds ``check``, a hash of the words at each span's source, independent of the window keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                part = batch.slice(begin, end - begin)
                found = words.Words(part.column(text), lower=lower)
                ranges = part.column("_ranges")
                flat = ranges.flatten()
                place, n = (flat.field(k).to_numpy() for k in range(2))
                row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(ranges).to_numpy(zero_copy_only=False))
                check = words.range_hashes(found.hashes(1), found.first[row] + place, n.astype(np.int64) + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("source").take(pa.array(row)), pa.array(place), pa.array(n), pa.array(check.view(np.int64))],
                    ["source", "source_place", "n", "check"])

    wanted = spans.select("source", "source_place", "n").distinct().groupBy("source").agg(
        F.collect_list(F.struct("source_place", "n")).alias("_ranges"))
    texts = repeats.flag_keys(docs.select(doc_id, text), doc_id, wanted.select("source"), "_flag").where("_flag")
    checks = texts.join(wanted, F.col(doc_id) == F.col("source")).select("source", text, "_ranges").mapInArrow(
        run, "source long, source_place int, n int, check long")
    return spans.join(checks, ["source", "source_place", "n"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """Removes every word in a window of ``size`` words that also occurs in a document with a smaller id.

    Words are runs of anything but ASCII white space, taken as they are; the
    text becomes its kept words joined by single blanks.  Adds n_words and
    n_removed.  Windows are judged on the input, so the order of removal does
    not matter.  NULL texts stay NULL and have no words; texts shorter than a
    window stay whole; rows without an id are neither cut nor a source; ids
    must be unique.  Columns named n_words or n_removed are replaced."""
    edges = _edges(docs, doc_id, text, size, repeats.bucket_count(docs, text))
    spans = compact_paths(repeats.repeated_pieces(edges)).checkpoint()
    checked = source_hashes(spans, docs, doc_id, text, size).select("doc", "place", "n", "check")
    return repeats.remove_windows(docs, checked, doc_id, text, size, words.PRINTED, False, True)
