"""Benchmark passages inside training texts, found with an FM-index per shard of texts.

The texts of a shard become one sequence of word codes.  Its suffix array gives
the Burrows-Wheeler transform, held in a wavelet matrix whose ranks drive
backward search for all phrases at once; occurrences are located by walking
back to sampled suffix positions.  Only words that the phrases use get a code:
any other word ends a run, and a run shorter than the shortest phrase cannot
hold one, so the index covers just the stretches that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from maltflow.llm import words

SAMPLE_EVERY = 8


class FMIndex:
    """Occurrences of word phrases in a sequence of codes, where 0 ends a run."""

    def __init__(self, codes: np.ndarray):
        n = self.n = len(codes)
        suffixes = self._suffixes(codes)
        before = codes[suffixes - 1]  # the first suffix wraps to the last code, which is 0
        self.rank_tables, self.zeros = [], []
        column = before
        self.levels = max(1, int(codes.max()).bit_length())
        for level in range(self.levels - 1, -1, -1):
            bits = (column >> level) & 1
            self.rank_tables.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self.zeros.append(int(n - bits.sum()))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        totals = np.bincount(codes, minlength=1 << self.levels)
        self.smaller = np.concatenate([[0], np.cumsum(totals)])[:-1]
        # Where each code's block begins in the last level's order.
        self.block = self._descend(np.arange(1 << self.levels), np.zeros(1 << self.levels, np.int64))
        self.before = before
        # Every run's first word is sampled too, so a walk never leaves its run.
        self.sampled = (suffixes % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    @staticmethod
    def _suffixes(codes: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; run ends all differ, in order of place."""
        n = len(codes)
        ends = codes == 0
        rank = np.where(ends, np.cumsum(ends) - 1, codes + ends.sum()).astype(np.int64)
        reach = 1
        while True:
            following = np.zeros(n, np.int64)
            following[: n - reach] = rank[reach:] + 1
            key = rank * (int(rank.max()) + int(following.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = steps
            if steps[-1] == n - 1:
                return order
            reach *= 2

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for table, zeros, level in zip(self.rank_tables, self.zeros, range(self.levels - 1, -1, -1)):
            ones = table[at]
            at = np.where((code >> level) & 1, zeros + ones, at - ones)
        return at

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code stands in the transform before the given row."""
        return self._descend(code, at) - self.block[code]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of every occurrence; phrases are rows of codes, filled up with 0."""
        low = np.zeros(len(phrases), np.int64)
        # A word beyond the index's largest code does not occur at all.
        high = np.where((phrases < len(self.smaller)).all(axis=1), self.n, 0)
        for step in range(phrases.shape[1]):
            go = np.flatnonzero((step < lengths) & (low < high))
            code = phrases[go, lengths[go] - 1 - step]
            low[go] = self.smaller[code] + self.rank(code, low[go])
            high[go] = self.smaller[code] + self.rank(code, high[go])
        phrase, offset = words.spread(np.maximum(high - low, 0))
        row = low[phrase] + offset
        place, steps = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        walking = np.arange(len(row))
        while len(walking):
            here = self.sampled[row[walking]]
            found = walking[here]
            place[found] = self.samples[self.sample_rank[row[found]]] + steps[found]
            walking = walking[~here]
            code = self.before[row[walking]]
            row[walking] = self.smaller[code] + self.rank(code, row[walking])
            steps[walking] += 1
        return phrase, place


class Phrases:
    """The distinct word windows of some items, and the items each belongs to."""

    def __init__(self, items: list[str], texts: list[str | None], size: int):
        found = words.Words(pa.array(texts, pa.string()), words.ALPHANUMERIC, lower=True)
        hashes = found.hashes()
        self.vocabulary = np.sort(hashes)
        self.vocabulary = self.vocabulary[np.append(True, np.diff(self.vocabulary) != 0)] if len(hashes) else hashes
        codes = np.searchsorted(self.vocabulary, hashes) + 1
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, begin, end in zip(items, found.first[:-1].tolist(), found.first[1:].tolist()):
            for at in range(begin, max(end - size + 1, begin + (end > begin))):
                owners.setdefault(tuple(codes[at: min(at + size, end)].tolist()), set()).add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.codes = np.zeros((len(owners), size), np.int64)
        for i, phrase in enumerate(owners):
            self.codes[i, : len(phrase)] = phrase
        self.owners = [sorted(x) for x in owners.values()]

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, index of its first word) of all occurrences in the texts of a shard."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.lengths) or not len(hashes):
            return nothing
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        if not len(known):
            return nothing
        text = np.searchsorted(first, known, side="right")
        opens = np.concatenate([[True], (np.diff(known) != 1) | (np.diff(text) != 0)])
        run = np.cumsum(opens) - 1
        long = (np.bincount(run) >= self.lengths.min())[run]
        known, run = known[long], run[long]
        if not len(known):
            return nothing
        # One 0 after each run.
        run = np.cumsum(np.concatenate([[False], np.diff(run) != 0]))
        slot = np.arange(len(known)) + run
        codes = np.zeros(len(known) + int(run[-1]) + 1, np.int64)
        codes[slot] = at[known] + 1
        word_at = np.zeros(len(codes), np.int64)
        word_at[slot] = known
        phrase, place = FMIndex(codes).find(self.codes, self.lengths)
        return phrase, word_at[place]


def _blocks(items: DataFrame, item_id: str, text: str, size: int, most_bytes: int) -> Iterator[Phrases]:
    """The items in blocks of bounded size, each small enough to hand to every task."""
    ids, texts, held = [], [], 0
    for row in items.select(item_id, text).toLocalIterator():
        ids.append(str(row[0]))
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= most_bytes:
            yield Phrases(ids, texts, size)
            ids, texts, held = [], [], 0
    if ids:
        yield Phrases(ids, texts, size)


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    size: int = 10, block_bytes: int = 8 << 20, cut: bool = False,
) -> DataFrame:
    """Marks every stretch of ``size`` words that a document shares with an item.

    Words are runs of ASCII letters and digits and non-ASCII characters, compared
    without regard to ASCII case.  An item shorter than ``size`` words counts
    whole.  Adds n_words, spans (merged, first to last word), and items (ids as
    sorted text); with ``cut`` the text loses its spans, from the first to the
    last character of each.  Columns of these names are replaced.

    NULL texts have no words and stay NULL; repeated items count once; without
    items, or without documents, nothing is marked.  Items travel to the tasks
    in broadcasts of about ``block_bytes`` each."""
    added = ["n_words", "spans", "items"]
    docs = docs.drop(*added)
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in _blocks(items, item_id, item_text, size, block_bytes)]
    span = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()),
                           T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                yield _mark(batch.slice(begin, end - begin), text, [b.value for b in blocks], cut)

    return docs.mapInArrow(run, schema)


def _mark(part: pa.RecordBatch, text: str, blocks: list[Phrases], cut: bool) -> pa.RecordBatch:
    found = words.Words(part.column(text), words.ALPHANUMERIC, lower=True)
    hashes = found.hashes()
    hit = np.zeros(len(found), bool)
    items: list[set[str]] = [set() for _ in range(part.num_rows)]
    for block in blocks:
        phrase, at = block.search(hashes, found.first)
        hit |= words.covered(len(found), at, block.lengths[phrase])
        for row, p in set(zip((np.searchsorted(found.first, at, side="right") - 1).tolist(), phrase.tolist())):
            items[row].update(block.owners[p])
    row = found.row
    begins = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (np.diff(row) != 0)])) if len(hit) else np.zeros(0, np.int64)
    ends = np.flatnonzero(hit & np.concatenate([~hit[1:] | (np.diff(row) != 0), [True]])) if len(hit) else begins
    per_text = np.bincount(row[begins], minlength=part.num_rows)
    places = pa.StructArray.from_arrays(
        [pa.array((x - found.first[row[x]]).astype(np.int32)) for x in (begins, ends)], ["first", "last"])
    spans = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32()), places)
    columns = dict(zip(part.schema.names, part.columns))
    if cut and len(begins):
        keep = ~words.covered(len(found.raw), found.start[begins], found.end[ends] - found.start[begins])
        kept = np.concatenate([[0], np.cumsum(keep)])[found.offsets]
        body = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(found.raw[keep])])
        missing = part.column(text).is_null()
        columns[text] = pa.compute.if_else(missing, pa.scalar(None, pa.large_string()), body).cast(part.column(text).type)
    return pa.RecordBatch.from_arrays(
        [*columns.values(), pa.array(found.counts, pa.int64()), spans, pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        [*columns, "n_words", "spans", "items"])
