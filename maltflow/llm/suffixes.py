"""Long passages that repeat earlier documents, found from matches at selected places.

Of all word suffixes only those at content-selected places are kept: where the
hash of the next words is least among its neighbours, so that equal passages
keep equal suffixes.  Suffixes of different documents whose first words have
the same hash are seeds, and every stretch of the wanted length around a seed
is hashed and matched in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltflow.llm import repeats, words
from maltflow.llm.substrings import compact_paths, source_hashes


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best of every ``width`` consecutive values, in log(width) passes."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def selected_suffixes(keys: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """Which suffixes are kept: those with the least key of some ``reach`` consecutive
    ones of a text.  ``at`` holds the word index of each key, in order."""
    if len(keys) < reach:
        return np.zeros(len(keys), bool)
    least = _sliding(keys, reach, np.minimum)
    least[at[reach - 1:] - at[: len(least)] != reach - 1] = 0  # the stretch would leave its text
    edge = np.zeros(reach - 1, np.uint64)
    return _sliding(np.concatenate([edge, least, edge]), reach, np.maximum) == keys


def _suffixes(docs: DataFrame, doc_id: str, text: str, size: int, seed: int, buckets: int) -> DataFrame:
    """The kept suffixes, keyed by their first ``seed`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = repeats.Windows(buckets)
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                part = batch.slice(begin, end - begin)
                found = words.Words(part.column(text))
                keys, at = words.windows(found.hashes(), found.first, seed)
                kept = selected_suffixes(keys, at, size - seed + 1)
                keys, at = keys[kept], at[kept]
                row = np.searchsorted(found.first, at, side="right") - 1
                yield from out.add(keys, part.column(doc_id).to_numpy()[row], at - found.first[row], keys)
        yield from out.flush()

    return docs.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(run, repeats.Windows.schema)


def _extended(seeds: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, seed: int, buckets: int) -> DataFrame:
    """All stretches of ``size`` words that hold a seed, in the documents on both of its sides."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = repeats.Windows(buckets)
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                part = batch.slice(begin, end - begin)
                found = words.Words(part.column(text))
                hashes = found.hashes()
                starts, at = words.windows(hashes, found.first, seed)
                keys, windows = words.windows(hashes, found.first, size)
                if not len(windows):
                    continue
                places = part.column("_places")
                row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(places).to_numpy(zero_copy_only=False))
                known = found.first[row] + places.flatten().to_numpy()
                # A seed may stand in the text more than once.
                text_of = np.searchsorted(found.first, at, side="right") - 1
                starts = words.mix(starts + text_of.astype(np.uint64))
                chosen = np.sort(starts[np.searchsorted(at, known)])
                again = at[chosen[np.minimum(np.searchsorted(chosen, starts), len(chosen) - 1)] == starts]
                first = np.maximum(again - (size - seed), 0)
                near = words.covered(len(found), first, again - first + 1)[windows]
                keys, windows = keys[near], windows[near]
                row = np.searchsorted(found.first, windows, side="right") - 1
                yield from out.add(keys, part.column(doc_id).to_numpy()[row], windows - found.first[row], keys)
        yield from out.flush()

    places = seeds.select(F.explode(F.array(
        F.struct("doc", "place"), F.struct(F.col("source").alias("doc"), F.col("source_place").alias("place")))).alias("s")
    ).select("s.*").distinct().groupBy("doc").agg(F.collect_list("place").alias("_places"))
    texts = repeats.flag_keys(docs.select(doc_id, text), doc_id, places.select("doc"), "_flag").where("_flag")
    return texts.join(places, F.col(doc_id) == F.col("doc")).select(doc_id, text, "_places").mapInArrow(
        run, repeats.Windows.schema)


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """(doc, place, n, source, source_place): n overlapping stretches of ``size`` words, from
    the word ``place`` on, that also stand in the earlier document ``source``.

    Every stretch of ``size`` words that occurs in a document with a smaller id
    is reported, once.  Words are runs of anything but ASCII white space, taken
    as they are.  NULL texts and texts of fewer words have none; rows without an
    id take no part; ids must be unique."""
    seed = size * 3 // 5
    buckets = repeats.bucket_count(docs, text)
    seeds = repeats.repeated_pieces(_suffixes(docs, doc_id, text, size, seed, buckets)).select(
        "doc", "place", "source", "source_place", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k")).select(
        "doc", (F.col("place") + F.col("k")).alias("place"), "source", (F.col("source_place") + F.col("k")).alias("source_place"))
    return compact_paths(repeats.repeated_pieces(
        _extended(seeds.checkpoint(), docs, doc_id, text, size, seed, buckets)))


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """Cuts every passage of at least ``size`` words that an earlier document has out of the texts.

    The first document keeps the passage.  The rest of a text keeps its layout;
    a text that was a copy as a whole becomes what stood around its words.
    Adds n_words and n_removed, replacing columns of these names."""
    spans = shared_passages(docs, doc_id, text, size).checkpoint()
    checked = source_hashes(spans, docs, doc_id, text, size).select("doc", "place", "n", "check")
    return repeats.remove_windows(docs, checked, doc_id, text, size, words.PRINTED, False, False)
