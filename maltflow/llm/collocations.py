"""Word sequences that stand together more often than their parts suggest.

A phrase of n words is a pair of phrases of n - 1 words: the one without its
last word, and the one without its first.  So every length is counted like
word pairs.  The most frequent symbols (words, then pairs, then triples) are
ranked by frequency, and their ranks span a table that is split into square
tiles; a tile that many pairs of a task fall into is counted with one dense
``bincount``, all other pairs as sorted coordinates.  Spark adds the counts up,
frequent phrases are ranked anew, and become the symbols of the next length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltflow.llm import words

RANKED = 2048  # symbols with a rank
TILE = 512  # ranks along the side of a tile
FILTER_BITS = 24
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of the phrase with this beginning and this end."""
    return words.mix(prefix * _STEP + suffix)


class Symbols:
    """The frequent phrases of one length, as much as a task needs to know of them: the
    keys of the most frequent, by rank, and a bit map that leaves out most rare ones.
    Both have the same size for any number of phrases."""

    def __init__(self, frequent: DataFrame):
        top = frequent.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toArrow()["key"].to_numpy()
        self.ranked = top.astype(np.int64).view(np.uint64)
        self.order = np.argsort(self.ranked)
        place = F.expr(f"key & {(1 << FILTER_BITS) - 1}")
        masks = frequent.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("mask")).toArrow()
        self.masks = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        self.masks[masks["at"].to_numpy()] = masks["mask"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64((1 << FILTER_BITS) - 1)
        return (self.masks.view(np.uint64)[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or RANKED where it has none."""
        if not len(self.ranked):
            return np.full(len(keys), RANKED)
        at = self.order[np.minimum(np.searchsorted(self.ranked, keys, sorter=self.order), len(self.ranked) - 1)]
        return np.where(self.ranked[at] == keys, at, RANKED)


class PairCounts:
    """Pairs of neighbouring symbols with their counts, held in bounded memory."""

    names = ["key", "prefix", "suffix", "n"]

    def __init__(self, symbols: Symbols, most: int = 1_000_000):
        self.symbols, self.most = symbols, most
        self.side = RANKED // TILE
        self.tiles: dict[int, np.ndarray] = {}
        self.sparse: list[tuple[np.ndarray, ...]] = []

    def add(self, prefix: np.ndarray, suffix: np.ndarray) -> Iterator[pa.RecordBatch]:
        row, column = self.symbols.rank(prefix), self.symbols.rank(suffix)
        ranked = (row < RANKED) & (column < RANKED)
        tile = np.where(ranked, row // TILE * self.side + column // TILE, self.side ** 2)
        sizes = np.bincount(tile, minlength=self.side ** 2 + 1)[:-1]
        rest = ~ranked
        for t in np.flatnonzero(sizes):
            here = tile == t
            if t in self.tiles or sizes[t] * 16 >= TILE * TILE:
                cell = row[here] % TILE * TILE + column[here] % TILE
                self.tiles[t] = self.tiles.get(t, 0) + np.bincount(cell, minlength=TILE * TILE)
            else:
                rest |= here
        prefix, suffix = prefix[rest], suffix[rest]
        self._hold(_joined(prefix, suffix), prefix, suffix, np.ones(len(prefix), np.int64))
        if sum(len(c[0]) for c in self.sparse) > self.most:
            merged = self.sparse
            self.sparse = []
            self._hold(*(np.concatenate(c) for c in zip(*merged)))
            if len(self.sparse[0][0]) > self.most // 2:
                yield from self._sent()

    def _hold(self, key, prefix, suffix, n) -> None:
        """Keeps coordinates sorted and each of them once."""
        if len(key):
            order = np.argsort(key)
            starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            first = order[starts]
            self.sparse.append((key[first], prefix[first], suffix[first], np.add.reduceat(n[order], starts)))

    def _sent(self) -> Iterator[pa.RecordBatch]:
        for columns in self.sparse:
            for begin in range(0, len(columns[0]), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[begin: begin + 100_000].view(np.int64)) for c in columns], self.names)
        self.sparse = []

    def flush(self) -> Iterator[pa.RecordBatch]:
        for t, counts in self.tiles.items():
            cell = np.flatnonzero(counts)
            prefix = self.symbols.ranked[t // self.side * TILE + cell // TILE]
            suffix = self.symbols.ranked[t % self.side * TILE + cell % TILE]
            self._hold(_joined(prefix, suffix), prefix, suffix, counts[cell])
        self.tiles = {}
        yield from self._sent()


def _pieces(part: pa.RecordBatch) -> tuple[words.Words, np.ndarray, np.ndarray]:
    """The words of the texts, their keys, and how many words follow until the piece ends, the word included."""
    found = words.Words(part.column("text"), _WORD_BYTES, lower=True)
    if not len(found):
        return found, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = found.row
    keys = words.mix(found.hashes() + part.column("seed").to_numpy().view(np.uint64)[row] * _STEP)
    breaks = np.cumsum(_BREAKS[found.data])[found.start]
    piece = np.cumsum(np.append(True, (np.diff(breaks) != 0) | (np.diff(row) != 0))) - 1
    return found, keys, np.cumsum(np.bincount(piece))[piece] - np.arange(len(keys))


def _word_counts(texts: DataFrame) -> DataFrame:
    """(lang, key, word, n) of every word, and a row without a word for all of a language's words."""
    names = ["lang", "key", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        total: dict[str, int] = {}

        def sent() -> pa.RecordBatch:
            rows = [(lang, None, None, n) for lang, n in total.items()]
            rows += [(lang, key, word, n) for key, (lang, word, n) in held.items()]
            kinds = pa.string(), pa.int64(), pa.string(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for begin, end in words.slices(batch.column("text"), 1 << 20):
                part = batch.slice(begin, end - begin)
                found, keys, _ = _pieces(part)
                if not len(keys):
                    continue
                langs = part.column("lang").to_pylist()
                for lang, n in zip(langs, found.counts.tolist()):
                    total[lang] = total.get(lang, 0) + n
                keys, first, n = np.unique(keys.view(np.int64), return_index=True, return_counts=True)
                data, row = found.data.tobytes(), found.row[first].tolist()
                for key, r, a, b, count in zip(keys.tolist(), row, found.start[first].tolist(), found.end[first].tolist(), n.tolist()):
                    if key in held:
                        held[key][2] += count
                    else:
                        held[key] = [langs[r], data[a:b].decode(), count]
                if len(held) > 300_000:
                    yield sent()
                    held, total = {}, {}
        if total:
            yield sent()

    return texts.mapInArrow(run, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _phrase_counts(texts: DataFrame, size: int, symbols: Symbols) -> DataFrame:
    """(key, prefix, suffix, n) of the phrases of ``size`` words whose parts may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PairCounts(symbols)
        for batch in batches:
            for begin, end in words.slices(batch.column("text"), 1 << 20):
                _, keys, left = _pieces(batch.slice(begin, end - begin))
                for _ in range(size - 2):
                    keys = _joined(keys[:-1], keys[1:])
                known = symbols.may_hold(keys)
                at = np.flatnonzero(known[:-1] & known[1:] & (left[: max(len(keys) - 1, 0)] >= size))
                yield from counts.add(keys[at], keys[at + 1])
        yield from counts.flush()

    return texts.select("text", "seed").mapInArrow(run, "key long, prefix long, suffix long, n long").groupBy(
        "key", "prefix", "suffix").agg(F.sum("n").alias("n"))


def _with_parts(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Adds the words, and the counts of the beginnings (``firsts``) and of the ends (``rests``) at every cut."""
    begins = shorter.select(F.col("key").alias("prefix"), "lang", F.col("words").alias("begin"),
                            F.concat("firsts", F.array("n")).alias("firsts"))
    ends = shorter.select(F.col("key").alias("suffix"), F.slice("words", -1, 1).alias("end"),
                          F.concat(F.array("n"), "rests").alias("rests"))
    return counted.join(begins, "prefix").join(ends, "suffix").select(
        "lang", "key", F.concat("begin", "end").alias("words"), "n", "firsts", "rests", "prefix", "suffix")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, share: float = 0.8, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at ``.,;:!?`` and line ends into pieces, and these at blanks
    and tabs into words, without regard to ASCII case.  A phrase has 2 to
    ``longest`` words of one piece and occurs ``a`` times, at least ``least``.  Its
    score is 2,000,000 a / (l + r), rounded down, where l and r are the counts of
    the two parts at the cut that scores lowest (the first such cut).  A phrase is left out if a
    longer one that contains it occurs at least ``share`` times as often (in whole
    hundredths).  ``n`` counts all words of the language.

    NULL texts count as empty and a NULL language as ``und``; repeated rows
    count again.  Ties are ordered by a, then by the phrase in byte order.
    Counts are exact; phrases are told apart by 64-bit keys."""
    seed = F.xxhash64(F.coalesce(F.col(lang), F.lit("und")))
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"), seed.alias("seed"))
    counted = _word_counts(texts).where(F.col("key").isNull() | (F.col("n") >= least)).checkpoint()
    totals = counted.where("key is null").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<bigint>")
    level = counted.where("key is not null").select(
        "lang", "key", F.array("word").alias("words"), "n", none.alias("firsts"), none.alias("rests"))
    levels = []
    for size in range(2, longest + 1):
        found = _phrase_counts(texts, size, Symbols(level)).where(F.col("n") >= least)
        level = _with_parts(found, level).checkpoint()
        levels.append(level)
    phrases = reduce(DataFrame.unionByName, levels)

    # What lies two words deeper lies in a phrase between that is at least as frequent, so direct parts are enough.
    inside = phrases.select(F.explode(F.array("prefix", "suffix")).alias("key"), F.col("n").alias("longer")).groupBy("key").agg(
        F.max("longer").alias("longer"))
    alone = phrases.join(inside, "key", "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * round(share * 100)))

    def score(first, cut):
        rest = F.get("rests", cut)
        value = F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(2_000_000), (first + rest).cast("decimal(20,0)"))
        return F.struct(value.alias("score"), cut.alias("cut"), first.alias("l"), rest.alias("r"))

    lowest = F.array_min(F.transform("firsts", score))
    scored = alone.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), lowest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
