"""Which tokens of two tokenizers stand for the same stretches of text, over a whole corpus.

Both token lists of a text are laid over its bytes.  Where a token of each ends
at the same byte, the lists are cut, and all tokens of a slice are linked.
Tokenizers start anew at most blanks, so texts are cut there first and every
different stretch of a lot of texts is tokenized and aligned once.

Lots are of bounded size.  A lot asks for the corpus-wide counts
of its distinct links once, however often they occur in it, so no frequent link
gathers a row for every document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.llm import words
from maltflow.session import fresh_folder

ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_best": "long", "count_sum": "long", "groups": "string"}


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as they are, and the other bytes from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a SentencePiece model with byte fallback (b)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        byte_of = _byte_of_character()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode() for e in entries]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        # Every id as text with what may follow it in the groups: a's ids first, then b's.
        tables = (",|", entries), (",;", pieces)
        self.written = pa.array([f"{i}{mark}" for marks, table in tables for mark in marks for i in range(len(table))], pa.large_string())

    def align(self, cut: list[str]) -> pa.Table:
        """Aligns stretches that begin with a blank: a, b and groups count their tokens and groups, ``text`` holds the
        groups with ``;`` after each, ``links`` the linked ids as a << 32 | b.  ``good`` is false, and there
        are no tokens, where the tokens do not spell the stretch."""
        parts = [self._aligned(cut[i: i + 10_000]) for i in range(0, max(len(cut), 1), 10_000)]
        return pa.concat_tables(parts)

    def _tokens(self, cut: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all stretches by both tokenizers, and which stretches they spell."""
        # Many short stretches are tokenized at once; white space at a stretch's end would change how the next begins.
        open_, begin = [], 0
        for end, stretch in enumerate(cut, 1):
            if end - begin == 200 or end == len(cut) or stretch[-1].isspace():
                open_.append((begin, end))
                begin = end
        good, found = np.ones(len(cut), bool), {}
        while open_:
            blocks = ["".join(cut[i:j]) for i, j in open_]
            encoded = self.a.encode_batch_fast(blocks, add_special_tokens=False), self.b.encode([x[1:] for x in blocks], num_threads=1)
            again = []
            for (i, j), block, a, b in zip(open_, blocks, *encoded):
                a, block = a.ids, block.encode()
                if b"".join([self.a_bytes[x] for x in a]) == block == b"".join([self.b_bytes[x] for x in b]):
                    found[i] = a, b
                elif j - i > 1:
                    again += [(k, k + 1) for k in range(i, j)]
                else:
                    good[i] = False
            open_ = again
        ids = [np.array([x for i in sorted(found) for x in found[i][k]], np.int64) for k in (0, 1)]
        return *ids, good

    def _aligned(self, cut: list[str]) -> pa.Table:
        a, b, good = self._tokens(cut)
        # Token ends are looked up by byte; where both tokenizers end a token, the id lists are cut.
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_at = dict(zip(a_ends.tolist(), range(1, len(a) + 1)))
        b_at = dict(zip(b_ends.tolist(), range(1, len(b) + 1)))
        common = sorted(a_at.keys() & b_at.keys())
        a_cut, b_cut = (np.array([0, *(at[end] for end in common)]) for at in (a_at, b_at))
        n_a, n_b = np.diff(a_cut), np.diff(b_cut)

        ends = np.cumsum(np.array([len(s.encode()) for s in cut], np.int64) * good)
        owner = np.searchsorted(ends, np.array(common, np.int64))  # the stretch of each group
        counts = [np.bincount(owner, weights, len(cut)).astype(np.int64) for weights in (n_a, n_b, None, n_a * n_b)]

        group, place = words.spread(n_a * n_b)
        links = a[a_cut[group] + place // n_b[group]] << 32 | b[b_cut[group] + place % n_b[group]]

        # In the groups' text a's tokens of a group stand before b's.
        codes = np.zeros(len(a) + len(b), np.int64)
        of_a, of_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        a_last, b_last = (np.isin(np.arange(len(x)), c[1:] - 1) for x, c in ((a, a_cut), (b, b_cut)))
        codes[np.arange(len(a)) + b_cut[of_a]] = a + a_last * len(self.a_bytes)
        codes[np.arange(len(b)) + a_cut[of_b + 1]] = 2 * len(self.a_bytes) + b + b_last * len(self.b_bytes)
        tokens = np.append(0, np.cumsum(counts[0] + counts[1]))
        return pa.table({
            "good": good, "a": counts[0], "b": counts[1], "groups": counts[2], "text": _merged(self.written.take(pa.array(codes)), tokens),
            "links": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[3])), pa.int32()), pa.array(links))})


def _merged(texts: pa.Array, first: np.ndarray) -> pa.Array:
    """Neighbouring texts as one; ``first`` holds the first text of each result."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1][first]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets.copy()), texts.buffers()[2]])


@lru_cache(maxsize=1)
def _pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(SparkFiles.get(byte_level_file), SparkFiles.get(piece_file))


def stretches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts, each with a blank before it, cut before blanks; and where each text begins among the stretches.

    It is only cut where white space begins and is not a text's last blank:
    there both tokenizers start a token, whatever stands before.  NULL and
    empty texts have no stretches."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(blank, texts, nothing))
    found = words.Words(texts, np.ones(256, bool))
    data, offsets = found.data, found.offsets
    before = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    # The last bytes of white space beyond ASCII; a few other characters are taken for it, which costs nothing.
    white = (one <= 0x20) | ((one >= 0x80) & ((two == 0xC2) | np.isin(three, [0xE1, 0xE2, 0xE3])))
    opens = np.append((data == 0x20) & ~white, False)
    opens[offsets[1:] - 1] = False
    opens[offsets] = True
    bounds = np.flatnonzero(opens)
    parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return parts.dictionary_encode(), np.searchsorted(bounds, offsets)


def _packed(table: pa.Table) -> pa.Buffer:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue()


def _unpacked(column: pa.ChunkedArray) -> pa.Table:
    return pa.ipc.open_stream(column[0].as_buffer()).read_all()


def _lot(part: pa.RecordBatch, text: str, pair: TokenizerPair) -> tuple[pa.Buffer, pa.Buffer, np.ndarray, np.ndarray]:
    """The rows with the numbers of their stretches, the stretches, and each distinct link with its number of texts."""
    cut, first = stretches(part.column(text))
    found = pair.align(cut.dictionary.to_pylist())
    which, row = cut.indices.to_numpy(), np.repeat(np.arange(part.num_rows), np.diff(first))
    good = found.column("good").to_numpy()
    whole = np.ones(part.num_rows, bool)
    whole[row[~good[which]]] = False
    which, row = which[whole[row]], row[whole[row]]
    linked = found.column("links").combine_chunks()
    starts = linked.offsets.to_numpy()
    links, link = np.unique(linked.flatten().to_numpy(), return_inverse=True)

    once = np.sort(row.astype(np.int64) * len(found) + which)
    once = once[np.append(True, np.diff(once) != 0)[: len(once)]]
    text_of, stretch = once // max(len(found), 1), once % max(len(found), 1)
    owner, place = words.spread(np.diff(starts)[stretch])
    seen = np.sort(text_of[owner] * len(links) + link[starts[stretch[owner]] + place])
    seen = seen[np.append(True, np.diff(seen) != 0)[: len(seen)]]
    texts = np.bincount(seen % max(len(links), 1), minlength=len(links))

    numbers = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))]), pa.int32()), pa.array(which, pa.int32()))
    rows = pa.Table.from_batches([part]).drop_columns([text])
    # Columns go by position, as the caller's names may be anything.
    rows = pa.table([*rows.columns, numbers], [str(i) for i in range(rows.num_columns + 1)])
    numbered = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(link, pa.int32()))
    parts = found.select(["a", "b", "groups", "text"]).append_column("links", numbered)
    return _packed(rows), _packed(parts), links, texts


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text", lot_bytes: int = 7 << 20,
) -> DataFrame:
    """Every row without its text, with the alignment of its tokens by two tokenizers, a and b.

    Tokens are those of the text after a blank, without special tokens.
    Adds n_a and n_b (tokens), n_groups, ``groups`` (ids as ``a1,a2|b1;a3|b2``),
    n_links (pairs of tokens that share a group), count_sum and n_best.  The
    count of a pair of ids is the number of rows that link it anywhere in the
    table; count_sum adds up the counts of the row's links, and n_best tells how
    many of them have the highest count of their id of a.

    NULL and empty texts, and texts that the tokens do not spell byte for byte,
    have no tokens: zeros and ''.  Repeated rows count again.  Other columns
    pass through; columns of the added names are replaced."""
    spark = docs.sparkSession
    docs = docs.drop(*ADDED)
    for file in (byte_level_file, piece_file):
        spark.sparkContext.addFile(file)  # each under two megabytes
    names = [f.rsplit("/", 1)[-1] for f in (byte_level_file, piece_file)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pair = TaskContext.get().partitionId() << 32, _pair(*names)
        for batch in batches:
            for begin, end in words.slices(batch.column(text), lot_bytes):
                rows, parts, links, texts = _lot(batch.slice(begin, end - begin), text, pair)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([rows.to_pybytes()]), pa.array([parts.to_pybytes()]),
                     pa.array([links], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.int64()))],
                    ["lot", "rows", "parts", "links", "texts"])
                number += 1

    path = fresh_folder(spark, "aligned")
    # A row group is held in memory whole by its writer and its readers, so each holds one lot, already compressed.
    docs.mapInArrow(run, "lot long, rows binary, parts binary, links array<long>, texts array<long>").write.option(
        "parquet.block.row.count.limit", 1).option("compression", "none").parquet(path)
    asked = spark.read.parquet(path).select("lot", F.inline(F.arrays_zip("links", "texts"))).withColumnRenamed("links", "link")
    counts = asked.groupBy("link").agg(F.sum("texts").alias("n")).withColumn("a", F.shiftright("link", 32))
    # An id has no more partners than the other vocabulary has entries.
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(best, "a").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.select("lot", "link").join(counts, "link")

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema if f.name != text])
    for name, kind in ADDED.items():
        schema.add(name, kind)
    fields = schema.fieldNames()

    def finish(lot: pa.Table, answered: pa.Table) -> pa.Table:
        rows, parts = _unpacked(lot.column("rows")), _unpacked(lot.column("parts"))
        order = np.argsort(answered.column("link").to_numpy())
        n, best = (answered.column(c).to_numpy()[order].astype(np.int64) for c in ("n", "best"))
        links = parts.column("links").combine_chunks()
        starts, link = links.offsets.to_numpy(), links.flatten().to_numpy()
        totals = [np.diff(np.append(0, np.cumsum(x[link]))[starts]) for x in (best, n)]
        numbers = rows.columns[-1].combine_chunks()
        which, begins = numbers.flatten().to_numpy(), numbers.offsets.to_numpy()
        sums = [np.diff(np.append(0, np.cumsum(x[which]))[begins]) for x in (
            *(parts.column(c).to_numpy() for c in ("a", "b", "groups")), np.diff(starts).astype(np.int64), *totals)]
        texts = parts.column("text").combine_chunks().take(pa.array(which))
        groups = pc.utf8_slice_codeunits(_merged(texts, begins), 0, -1).cast(pa.string())  # without the last ;
        return pa.Table.from_arrays([*rows.columns[:-1], *map(pa.array, sums), groups], fields)

    lots = spark.read.parquet(path).select("lot", "rows", "parts")
    return lots.groupBy("lot").cogroup(answers.groupBy("lot")).applyInArrow(finish, schema)
