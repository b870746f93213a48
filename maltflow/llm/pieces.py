"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All distinct word pieces of a batch are merged at once: their symbols lie in
one flat array, every round finds each word's best pair, merges its
occurrences from the left, and closes the gaps, until no pair is in the
vocabulary.  The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.llm import words

SPACE = "▁"
_NONE = np.int32(np.iinfo(np.int32).max)


class PieceModel:
    """Merge tables of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        is_byte = [library.is_byte(i) for i in range(size)]
        if sum(is_byte) != 256 or library.normalize(" ÅＡ  b ") != SPACE * 2 + "ÅＡ" + SPACE * 2 + "b" + SPACE:
            raise ValueError("only models with byte fallback, a leading blank and no normalisation are supported")
        usual = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        if any(SPACE in p.lstrip(SPACE) for p in usual):
            raise ValueError("pieces that cross from one word into the next are not supported")
        self.size = size
        self.byte_ids = np.array([i for i in range(size) if is_byte[i]], np.int32)
        # A symbol is a piece's id, or the size of the vocabulary plus a character's code point.
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + np.int32(size)
        for piece, i in usual.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        scores = np.array([library.get_score(i) for i in range(size)])
        order = {s: r for r, s in enumerate(sorted({scores[i] for i in usual.values()}, reverse=True))}
        pairs = {}
        for piece, i in usual.items():
            for cut in range(1, len(piece)):
                sides = [int(self.symbol_of[ord(x)]) if len(x) == 1 else usual.get(x) for x in (piece[:cut], piece[cut:])]
                if None not in sides:
                    pairs[sides[0] << 32 | sides[1]] = (order[scores[i]], i)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.pairs.tolist()], np.int32)
        self.merged = np.array([pairs[k][1] for k in self.pairs.tolist()], np.int32)
        # ASCII characters that no longer piece holds always stand alone.
        joined = {c for p in usual if len(p) > 1 for c in p}
        self.alone = np.array([i < 0x80 and i != 0x20 and chr(i) not in joined for i in range(256)])
        texts = [bytes([i - int(self.byte_ids[0])]) if is_byte[i] else b"" if special[i] else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(pieces)]
        self.piece_bytes = pa.array(texts, pa.large_binary())

    def best(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair's merge and the piece it makes; a rank of _NONE where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of each word (given in order) as far as they go."""
        done = []
        while len(symbols):
            joins = np.append(word[1:] == word[:-1], False)
            rank, piece = self.best(symbols, np.append(symbols[1:], 0))
            rank[~joins] = _NONE
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(begins, len(word)))
            least = np.minimum.reduceat(rank, begins)
            settled = np.repeat(least == _NONE, lengths)
            done.append((symbols[settled], word[settled]))
            go = ~settled
            symbols, word, rank, piece = symbols[go], word[go], rank[go], piece[go]
            least = np.repeat(least, lengths)[go]
            if not len(symbols):
                break
            at = self._from_left(np.flatnonzero(rank == least))
            at = self._until_overtaken(at, symbols, word, piece, least)
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    @staticmethod
    def _from_left(at: np.ndarray) -> np.ndarray:
        """Of neighbouring pairs that share a symbol, every other one, beginning with the leftmost."""
        opens = np.concatenate([[True], np.diff(at) != 1])
        run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def _until_overtaken(self, at, symbols, word, piece, least) -> np.ndarray:
        """Drops merges of a word that come after one whose new neighbour pair ranks as well
        or better: that pair must be merged first, in the next round."""
        several = np.zeros(len(at), bool)
        same = word[at[1:]] == word[at[:-1]]
        several[1:] |= same
        several[:-1] |= same
        many = at[several]
        if not len(many):
            return at
        new = piece[many]
        last = len(symbols) - 1
        after, before = np.minimum(many + 2, last), np.maximum(many - 1, 0)
        right, _ = self.best(new, symbols[after])
        right[(word[after] != word[many]) | (many + 2 > last)] = _NONE
        previous = symbols[before]
        follows = np.append(False, np.diff(many) == 2)
        previous[follows] = new[np.flatnonzero(follows) - 1]
        left, _ = self.best(previous, new)
        left[(word[before] != word[many]) | (many == 0)] = _NONE
        overtaken = many[np.minimum(left, right) <= least[many]]
        limit = np.full(int(word[-1]) + 1, len(symbols))
        np.minimum.at(limit, word[overtaken], overtaken)
        return at[at <= limit[word[at]]]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids, one for each text; NULL counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(blank, texts, nothing))
        found = words.Words(texts, np.ones(256, bool))  # for the buffer: each text is one "word"
        data, offsets = found.data, found.offsets
        if not len(data):
            return pa.array([[]] * len(texts), pa.large_list(pa.int32()))
        opens = np.zeros(len(data) + 1, bool)
        opens[offsets] = True
        blank, alone = data == 0x20, self.alone[data]
        opens[1:-1] |= (blank[1:] & ~blank[:-1]) | alone[1:] | alone[:-1]
        bounds = np.flatnonzero(opens)
        parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        parts = parts.dictionary_encode()
        per_part = self._encode_parts(parts.dictionary)
        taken = per_part.take(parts.indices)
        ends = taken.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        return pa.LargeListArray.from_arrays(pa.array(ends - ends[0], pa.int64()), taken.flatten())

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        data = np.frombuffer(parts.buffers()[2], np.uint8)
        offsets = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1]
        points = np.frombuffer(data[offsets[0]: offsets[-1]].tobytes().decode().encode("utf-32-le"), np.uint32)
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        codes = self.symbol_of[np.where(points == 0x20, ord(SPACE), points)]
        symbols, word = self.merge(codes, np.repeat(np.arange(len(parts)), np.diff(leads)))
        # Characters outside the vocabulary become the ids of their UTF-8 bytes.
        point = symbols - self.size
        length = np.where(point < 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
        owner, place = words.spread(length)
        ids, point, length = symbols[owner], point[owner], length[owner]
        outside = point >= 0
        shift = 6 * (length - 1 - place)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[length]
        raw = np.where(place == 0, lead | (point >> shift), 0x80 | ((point >> shift) & 0x3F))
        ids[outside] = self.byte_ids[raw[outside]]
        counts = np.bincount(word[owner], minlength=len(parts))
        return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int64()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; NULL counts as empty."""
        ids = pc.fill_null(ids.cast(pa.large_list(pa.int32())), pa.scalar([], pa.large_list(pa.int32())))
        bounds = ids.offsets.to_numpy()
        joined = self.piece_bytes.take(ids.flatten())
        at = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
        starts = at[bounds - bounds[0]]
        body = joined.buffers()[2].to_pybytes() if joined.buffers()[2] else b""
        texts = []
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            begin += body[begin: begin + 1] == b" " and begin < end  # the blank that encoding puts first
            texts.append(body[begin:end].decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def _local(name: str) -> PieceModel:
    return load_model(SparkFiles.get(name))


def _ship(df: DataFrame, model_file: str) -> str:
    """Sends the model file (under a megabyte) to all executors."""
    df.sparkSession.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def encode(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the ids of each text, without begin or end ids.

    A column already named like ``ids`` is replaced.  NULL and empty texts have
    no ids.  Texts of any length are encoded whole."""
    name = _ship(df, model_file)
    df = df.drop(ids)
    names = [*df.columns, ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _local(name)
        for batch in batches:
            for begin, end in words.slices(batch.column(text), 2 << 20):
                part = batch.slice(begin, end - begin)
                found = model.encode(part.column(text)).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, found], names)

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that the ids stand for; NULL counts as no ids."""
    name = _ship(df, model_file)
    df = df.drop(text)
    names = [*df.columns, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _local(name)
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                yield pa.RecordBatch.from_arrays([*part.columns, model.decode(part.column(ids))], names)

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(text, T.StringType())]))


def encode_and_decode(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the ids of each text and the text they stand for, as ``encode`` and ``decode`` do.

    Both happen in one pass, so that a task needs one Python process and the texts go there once."""
    name = _ship(df, model_file)
    df = df.drop(ids, decoded)
    names = [*df.columns, ids, decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _local(name)
        for batch in batches:
            for begin, end in words.slices(batch.column(text), 1 << 20):
                part = batch.slice(begin, end - begin)
                found = model.encode(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, found.cast(pa.list_(pa.int32())), model.decode(found)], names)

    return df.mapInArrow(run, T.StructType([
        *df.schema, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())]))
