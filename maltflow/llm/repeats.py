"""Word windows that documents share with earlier documents: the exchange that finds
them, and the pass that takes their words out of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.llm import words
from maltflow.llm.keys import flag_keys

PIECE = "doc long, place int, n int, source long, source_place int"
_FIELDS = [f.split()[0] for f in PIECE.split(", ")]


def pack(*columns: np.ndarray) -> bytes:
    """Equally long number columns, compressed byte plane by byte plane."""
    table = np.stack([np.ascontiguousarray(c).astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8) for c in columns])
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(table.transpose(0, 2, 1)).tobytes())


def unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def first_and_later(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first entry of every key by document and place; every later document's
    first entry of the key; and for each of those, the key's first entry."""
    if not len(keys):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    tied = np.append(False, same) | np.append(same, False)
    part = order[tied]
    order[tied] = part[np.lexsort((places[part], docs[part], keys[part]))]
    opens = np.append(True, ~same)
    head = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    doc = docs[order]
    later = ~opens & np.append(True, np.diff(doc) != 0) & (doc != docs[head])
    return order[opens], order[later], head[later]


def runs(doc: np.ndarray, place: np.ndarray, source: np.ndarray, source_place: np.ndarray) -> list[np.ndarray]:
    """Joins entries that follow one another both in the document and in its source."""
    if not len(doc):
        return [doc, place, place, source, source_place]
    order = np.lexsort((place, doc))
    doc, place, source, source_place = (x[order] for x in (doc, place, source, source_place))
    follows = (np.diff(doc) == 0) & (np.diff(place) == 1) & (np.diff(source) == 0) & (np.diff(source_place) == 1)
    begins = np.flatnonzero(np.append(True, ~follows))
    return [doc[begins], place[begins], np.diff(np.append(begins, len(doc))), source[begins], source_place[begins]]


class Windows:
    """Collects (key, document, place, bucket) entries of a task and sends them on in bounded lots."""

    schema = "bucket int, entries binary, known binary"

    def __init__(self, buckets: int, lot: int = 1_500_000):
        self.buckets, self.lot = buckets, lot
        self.held: list[tuple[np.ndarray, ...]] = []

    def add(self, keys, docs, places, route) -> Iterator[pa.RecordBatch]:
        self.held.append((keys, docs, places, (route % np.uint64(self.buckets)).astype(np.int32)))
        if sum(len(h[0]) for h in self.held) >= self.lot:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """One row per bucket with each key's first entry, and the repeats known already."""
        if not self.held:
            return
        keys, docs, places, bucket = (np.concatenate(x) for x in zip(*self.held))
        self.held = []
        first, later, source = first_and_later(keys, docs, places)
        known = pack(*runs(docs[later], places[later], docs[source], places[source]))
        first = first[np.argsort(bucket[first], kind="stable")]
        cuts = np.searchsorted(bucket[first], np.arange(self.buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            part = first[cuts[b]: cuts[b + 1]]
            rows.append((int(b), pack(np.diff(keys[part].view(np.int64), prepend=0), docs[part], places[part]), None))
        if rows:
            at = len(known) % len(rows)
            rows[at] = (*rows[at][:2], known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "entries", "known"])


def repeated_pieces(entries: DataFrame) -> DataFrame:
    """Runs of windows whose key also occurs in a document with a smaller id, from the
    rows that ``Windows`` sends.  However often a key occurs, each lot sends it once."""
    def run(group: pa.Table) -> pa.Table:
        tables = [unpack(x, 3) for x in group.column("entries").to_pylist()]
        keys = np.concatenate([np.cumsum(t[0]) for t in tables])
        docs, places = (np.concatenate([t[k] for t in tables]) for k in (1, 2))
        _, later, source = first_and_later(keys, docs, places)
        found = [runs(docs[later], places[later], docs[source], places[source])]
        found += [list(unpack(x, 5)) for x in group.column("known").to_pylist() if x]
        columns = [np.concatenate(c) for c in zip(*found)]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        return pa.Table.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], _FIELDS)

    return entries.groupBy("bucket").applyInArrow(run, PIECE)


def bucket_count(docs: DataFrame, text: str, bytes_each: int = 8 << 20) -> int:
    """So many buckets that each gets the windows of about ``bytes_each`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, total // bytes_each)


def remove_windows(
    docs: DataFrame, spans: DataFrame, doc_id: str, text: str, size: int, word_bytes: np.ndarray, lower: bool, joined: bool,
) -> DataFrame:
    """Takes the repeated windows' words out of the texts; adds n_words and n_removed.

    ``spans`` has (doc, place, n, check): n windows from the place on, and the
    hash of their words in the source; a span whose words differ is ignored.
    Every window of the document that equals a repeated one goes too.  With
    ``joined`` the kept words are joined by one blank; otherwise the text keeps
    its layout and loses each removed stretch from its first to its last word.
    Only texts that may have spans are shuffled."""
    docs = docs.drop("n_words", "n_removed")
    lists = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("place", "n", "check")).alias("_spans"))
    flagged = flag_keys(docs, doc_id, lists.select("_doc"), "_flag")
    hit = flagged.where("_flag").join(lists, F.col(doc_id) == F.col("_doc"), "left").select(*docs.columns, "_spans")
    kind = hit.schema["_spans"].dataType
    rest = flagged.where("not _flag").select(*docs.columns, F.lit(None).cast(kind).alias("_spans"))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                part = batch.slice(begin, end - begin)
                found = words.Words(part.column(text), word_bytes, lower)
                gone = _repeated_words(found, part.column("_spans"), size)
                kept = (_kept_words if joined else _kept_text)(found, gone)
                missing = part.column(text).is_null()
                kept = pa.compute.if_else(missing, pa.scalar(None, pa.large_string()), kept).cast(part.column(text).type)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
                columns = [kept if name == text else part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(found.counts, pa.int64()), pa.array(removed, pa.int64())],
                    [*names, "n_words", "n_removed"])

    return hit.unionByName(rest).mapInArrow(run, schema)


def _repeated_words(found: words.Words, spans: pa.Array, size: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    counts = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    if not len(flat):
        return np.zeros(len(found), bool)
    place, n, check = (flat.field(k).to_numpy() for k in range(3))
    text = np.repeat(np.arange(len(spans)), counts)
    start = found.first[text] + place
    length = n.astype(np.int64) + size - 1
    inside = start + length <= found.first[text + 1]
    text, start, length, n, check = (x[inside] for x in (text, start, length, n, check))
    true = words.range_hashes(found.hashes(1), start, length).view(np.int64) == check
    group, offset = words.spread(n[true])
    # The same window elsewhere in the same text is a repeat as well.
    keys, at = words.windows(found.hashes(), found.first, size)
    keys = words.mix(keys + (np.searchsorted(found.first, at, side="right") - 1).astype(np.uint64))
    hit = np.sort(keys[np.searchsorted(at, start[true][group] + offset)])
    if not len(hit):
        return np.zeros(len(found), bool)
    equal = hit[np.minimum(np.searchsorted(hit, keys), len(hit) - 1)] == keys
    return words.covered(len(found), at[equal], size)


def _texts(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[keep])])


def _kept_words(found: words.Words, gone: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    start, end, row = found.start[~gone], found.end[~gone], found.row[~gone]
    last = np.append(np.diff(row) != 0, True)[: len(row)]
    data = np.append(found.raw, np.uint8(0x20))
    data[end[~last]] = 0x20
    keep = words.covered(len(data), start, end - start + ~last)
    return _texts(data, keep, found.offsets)


def _kept_text(found: words.Words, gone: np.ndarray) -> pa.Array:
    """Each text without the stretches of removed words."""
    row, at = found.row, np.flatnonzero(gone)
    follows = (np.diff(at) == 1) & (np.diff(row[at]) == 0)
    begins, ends = at[np.append(True, ~follows)[: len(at)]], at[np.append(~follows, True)[: len(at)]]
    keep = ~words.covered(len(found.raw), found.start[begins], found.end[ends] - found.start[begins])
    return _texts(found.raw, keep, found.offsets)
