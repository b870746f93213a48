"""Scores texts with a word bigram model smoothed by deleted interpolation.

Counts come from the training documents; the mixture of bigram, word and
uniform estimates depends on how often the context was seen, and its weights
are learned by expectation-maximisation on a part of the training documents
whose own counts are taken out.

Documents are grouped into blocks of bounded text size.  A block asks for the
counts of its distinct words and word pairs, sorted; the answers come back in
the same order, so neither side repeats the words, and no count table is ever
held by one task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltflow.llm import repeats, words

END = np.uint64(0x5851F42D4C957F2D)  # ends every text, and precedes its first word
CONTEXTS = 40  # context frequency classes, by powers of two
STEP = 4  # classes of estimates per power of two when the weights are learned


class Tokens:
    """The words of some texts with an end after each text, and the distinct words and pairs."""

    def __init__(self, texts: pa.ChunkedArray):
        found = words.Words(pa.concat_arrays([pa.array([], texts.type), *texts.chunks]), lower=True)
        self.lengths = found.counts + 1
        self.row = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.word = np.full(len(self.row), END)
        self.word[np.arange(len(found)) + found.row] = found.hashes()
        before = np.append(END, self.word[:-1]) if len(self.word) else self.word
        pair = words.mix(before * np.uint64(0xD6E8FEB86659FD93) + self.word)
        # Every text's history begins with an end, which is counted like a word.
        self.keys, self.index = zip(*(self._distinct(k) for k in (self.word, pair)))
        self.before = np.append(np.searchsorted(self.keys[0], END), self.index[0][:-1]) if len(self.word) else self.index[0]

    @staticmethod
    def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        opens = np.append(True, np.diff(keys[order]) != 0)[: len(keys)]
        index = np.empty(len(keys), np.int64)
        index[order] = np.cumsum(opens) - 1
        return keys[order][opens], index


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket that never falls as the keys rise."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _blocks(rows: DataFrame, most_bytes: int) -> DataFrame:
    """The rows in compressed blocks of bounded text size, and apart from them those that teach the weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end in words.slices(batch.column("text"), most_bytes):
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                packed = [_packed(part), _packed(part.filter(part.column("weighed")))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *(pa.array([x], pa.binary()) for x in packed)], ["block", "docs", "weighed"])
                number += 1

    return rows.mapInArrow(run, "block long, docs binary, weighed binary")


def _packed(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket the training counts of the block's distinct keys, in their order."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()
        for batch in batches:
            for block, *parts in zip(*(batch.column(c) for c in ("block", "docs", "weighed"))):
                rows = []
                # The documents that teach the weights ask once more on their own, without adding counts.
                for part, data in enumerate(parts):
                    rows += [(part, *row[:2], block.as_py(), row[2]) for row in _asked(_unpacked(data.as_buffer()), part == 0, buckets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["part", "kind", "bucket", "block", "asked"])

    def answer(group: pa.Table) -> pa.Table:
        tables = [repeats.unpack(x, 3) for x in group.column("asked").to_pylist()]
        keys = np.concatenate([np.cumsum(t[0]) for t in tables])
        order = np.argsort(keys)
        opens = np.append(True, np.diff(keys[order]) != 0)
        place = np.empty(len(keys), np.int64)
        place[order] = np.cumsum(opens) - 1
        sums = [np.add.reduceat(np.concatenate([t[k] for t in tables])[order], np.flatnonzero(opens)) for k in (1, 2)]
        ends = np.cumsum([len(t[0]) for t in tables])
        packed = [repeats.pack(*(s[place[end - len(t[0]): end]] for s in sums)) for t, end in zip(tables, ends)]
        n = len(packed)
        totals = [int((sums[0] > 0).sum()), int((sums[0] > sums[1]).sum()), int(sums[0].sum()), int(sums[1].sum())]
        first = [pa.array([t] + [0] * (n - 1), pa.int64()) for t in totals]
        return pa.Table.from_arrays(
            [*(group.column(c) for c in ("part", "kind", "bucket", "block")), pa.array(packed, pa.binary()), *first],
            ["part", "kind", "bucket", "block", "counts", "distinct", "distinct_kept", "tokens", "tokens_apart"])

    asked = blocks.mapInArrow(ask, "part int, kind int, bucket int, block long, asked binary")
    return asked.groupBy("kind", "bucket").applyInArrow(
        answer, "part int, kind int, bucket int, block long, counts binary, distinct long, distinct_kept long, tokens long, tokens_apart long")


def _asked(docs: pa.Table, counted: bool, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """(kind, bucket, keys with their own counts) for the distinct words and pairs of a block."""
    tokens = Tokens(docs.column("text"))
    train, weighed = (docs.column(c).to_numpy()[tokens.row] & counted for c in ("train", "weighed"))
    for kind in (0, 1):
        keys, index = tokens.keys[kind], tokens.index[kind]
        seen, apart = (np.bincount(index[x], minlength=len(keys)) for x in (train, weighed))
        cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            at = slice(cuts[b], cuts[b + 1])
            yield kind, int(b), repeats.pack(np.diff(keys[at].view(np.int64), prepend=0), seen[at], apart[at])


def _looked_up(tokens: Tokens, answers: pa.Table, apart: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, its pair with the word before, and the word before."""
    rows = sorted(zip(*(answers.column(c).to_pylist() for c in ("kind", "bucket", "counts"))), key=lambda r: r[:2])
    found = []
    for kind in (0, 1):
        seen, less = np.concatenate([repeats.unpack(r[2], 2) for r in rows if r[0] == kind], axis=1)
        found.append(seen - less if apart else seen)
    return found[0][tokens.index[0]], found[1][tokens.index[1]], found[0][tokens.before]


def _context(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(count + 1.0)), CONTEXTS - 1).astype(np.int32)


def learn_weights(seen: np.ndarray, pair: np.ndarray, word: np.ndarray, context: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each context class by expectation-maximisation.

    ``pair`` and ``word`` are estimates relative to the uniform one, ``seen``
    how often they occurred.  A class that was never seen takes equal weights."""
    estimates = np.stack([pair, word, np.ones(len(pair))], axis=1)
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # an unknown context has no pairs
    for _ in range(rounds):
        share = estimates * weights[context]
        share *= (seen / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(context, share[:, k], CONTEXTS) for k in range(3)], axis=1)
        known = total.sum(axis=1) > 0
        weights[known] = total[known] / total[known].sum(axis=1, keepdims=True)
    return weights


def score_texts(
    docs: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 6 << 20,
) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The documents whose ``held_out`` column is not true train the model.  Words are runs
    of anything but ASCII white space, without regard to ASCII case, and every
    text ends with one more token.  ``base_score`` is the text's log10
    probability by add-one word counts, ``score`` by the interpolated model.
    NULL and empty texts consist of their end alone.  A fifth of the training
    documents teaches the weights; without training documents every token is
    equally likely."""
    size = repeats.bucket_count(docs, text, block_bytes)
    rows = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
    ).withColumn("train", ~F.col("held_out")).withColumn(
        "weighed", F.col("train") & (F.pmod(F.xxhash64(F.lit("weights"), "id"), F.lit(5)) == 0))
    blocks = _blocks(rows, block_bytes).checkpoint()
    answers = _counts(blocks, size).checkpoint()
    totals = answers.where("kind = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (
        "distinct", "distinct_kept", "tokens", "tokens_apart"))).first()
    distinct, distinct_kept, all_tokens, apart = totals

    def counts(part: int):
        return answers.where(F.col("part") == part).select("kind", "bucket", "block", "counts").groupBy("block")

    def classes(group: pa.Table, answered: pa.Table) -> pa.Table:
        word, pair, before = _looked_up(Tokens(_unpacked(group.column("weighed")[0].as_buffer()).column("text")), answered, apart=True)
        uniform = 1 / (distinct_kept + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            pair, word = (np.maximum(np.round(STEP * np.log2(x)), -999) for x in (
                np.where(pair > 0, pair / before / uniform, 0), word / max(all_tokens - apart, 1) / uniform))
        keys = (_context(before).astype(np.int64) * 4000 + pair.astype(np.int64) + 1000) * 4000 + word.astype(np.int64) + 1000
        keys.sort()
        begins = np.flatnonzero(np.append(True, np.diff(keys) != 0))
        keys, n = keys[begins], np.diff(np.append(begins, len(keys)))
        columns = keys // 16_000_000, keys // 4000 % 4000 - 1000, keys % 4000 - 1000
        return pa.Table.from_arrays([*(pa.array(c.astype(np.int32)) for c in columns), pa.array(n, pa.int64())],
                                    ["context", "pair", "word", "n"])

    # A bounded table: one row per class of context and estimates.
    seen = (
        blocks.select("block", "weighed").join(answers.where("part = 1").select("block").distinct(), "block")
        .groupBy("block").cogroup(counts(1))
        .applyInArrow(classes, "context int, pair int, word int, n long")
        .groupBy("context", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    )
    pair, word = (np.where(seen[c] <= -999, 0, 2.0 ** (seen[c] / STEP)) for c in ("pair", "word"))
    weights = learn_weights(seen["n"].to_numpy(float), pair, word, seen["context"].to_numpy(int))

    def score(group: pa.Table, answered: pa.Table) -> pa.Table:
        group = _unpacked(group.column("docs")[0].as_buffer())
        tokens = Tokens(group.column("text"))
        word, pair, before = _looked_up(tokens, answered, apart=False)
        weight = weights[_context(before)]
        chance = (weight[:, 0] * pair / np.maximum(before, 1) + weight[:, 1] * word / max(all_tokens, 1)
                  + weight[:, 2] / (distinct + 1))
        n = len(tokens.lengths)
        base = np.log10((word + 1) / (all_tokens + distinct + 1))
        return pa.Table.from_arrays([
            group.column("id"), group.column("held_out"), pa.array(tokens.lengths, pa.int64()),
            pa.array(np.bincount(tokens.row[word > 0], minlength=n), pa.int64()), pa.array(np.full(n, all_tokens), pa.int64()),
            pa.array(np.bincount(tokens.row, base, n)), pa.array(np.bincount(tokens.row, np.log10(chance), n)),
        ], [doc_id, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return blocks.select("block", "docs").groupBy("block").cogroup(counts(0)).applyInArrow(
        score, f"`{doc_id}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
