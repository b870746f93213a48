"""License notices in texts: exact phrases, and longer notices with a few typing errors.

A notice with at most k edits still holds one of its k + 1 pieces unchanged.
Those pieces are searched for exactly; only around their places does the regex
library look for the whole notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from maltflow.llm import words

# Phrases that name a license by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Common short notices, in lower case and without punctuation.
NOTICES = {
    "licensed under the apache license version": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "this work is licensed under a creative commons": "cc",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

LETTERS_PER_ERROR = 12


class Notice:
    """A notice, its exact pieces with their offsets, and its pattern with bounded errors."""

    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.most = len(self.text) // LETTERS_PER_ERROR
        cuts = [len(self.text) * i // (self.most + 1) for i in range(self.most + 2)]
        self.pieces = [(begin, self.text[begin:end]) for begin, end in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(self.text), self.most))

    def find(self, data: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, begin, end, errors) of every match; texts are cut at the offsets."""
        found = set()
        for before, piece in self.pieces:
            at = data.find(piece)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                low = max(at - before - self.most, int(offsets[row]))
                high = min(at - before + len(self.text) + self.most, int(offsets[row + 1]))
                match = self.pattern.search(data, low, high)
                if match and (row, match.start(), match.end()) not in found:
                    found.add((row, match.start(), match.end()))
                    yield row, match.start(), match.end(), sum(match.fuzzy_counts)
                at = data.find(piece, at + 1)


def _plain(found: words.Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with one blank after each; where each text begins, and each word."""
    length = found.end - found.start + 1
    starts = np.concatenate([[0], np.cumsum(length)])
    data = np.append(found.data, np.uint8(0x20))
    word, place = words.spread(length)
    source = np.where(place == length[word] - 1, len(data) - 1, found.start[word] + place)
    return data[source].tobytes(), starts[found.first], starts


def find_notices(
    docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
) -> DataFrame:
    """Adds n_words, phrases (label, first and last word of each exact phrase) and notices
    (the same with the number of edits), replacing columns of these names.

    Words are runs of ASCII letters and digits and non-ASCII characters, without
    regard to ASCII case; what stands between words does not matter.  A notice
    may differ by one edit for every 12 of its letters.  A NULL text is empty,
    and texts of any length are searched whole."""
    docs = docs.drop("n_words", "phrases", "notices")
    names = [*docs.columns, "n_words", "phrases", "notices"]
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    fields = [T.StructField("label", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]
    schema = T.StructType([
        *docs.schema, T.StructField("n_words", T.LongType()), T.StructField("phrases", T.ArrayType(T.StructType(fields))),
        T.StructField("notices", T.ArrayType(T.StructType([*fields, T.StructField("similarity", T.DoubleType())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = []
        for phrase, label in phrases.items():
            own = words.Words(pa.array([phrase]), words.ALPHANUMERIC, lower=True)
            keys.append((label, own.hashes()))
        fuzzy = [Notice(notice, label) for notice, label in notices.items()]
        for batch in batches:
            for begin, end in words.slices(batch.column(text)):
                part = batch.slice(begin, end - begin)
                found = words.Words(part.column(text), words.ALPHANUMERIC, lower=True)
                exact = _phrases(found, keys)
                near = [[] for _ in range(part.num_rows)]
                data, offsets, starts = _plain(found)
                for notice in fuzzy:
                    for row, low, high, errors in notice.find(data, offsets):
                        first, last = (int(np.searchsorted(starts, x, side="right")) - 1 - int(found.first[row]) for x in (low, high - 1))
                        near[row].append({"label": notice.label, "first": first, "last": last,
                                          "similarity": 1 - errors / len(notice.text)})
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found.counts, pa.int64()),
                     *(pa.array(x, pa.list_(pa.struct(k))) for x, k in zip((exact, near), (_PHRASE, _NOTICE)))], names)

    return docs.mapInArrow(run, schema)


_PHRASE = [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]
_NOTICE = [*_PHRASE, ("similarity", pa.float64())]


def _phrases(found: words.Words, keys: list[tuple[str, np.ndarray]]) -> list[list[dict]]:
    """Every place where the words of a phrase follow one another in a text."""
    places: list[list[dict]] = [[] for _ in found.counts]
    hashes = found.hashes()
    for label, phrase in keys:
        at = np.flatnonzero(hashes[: max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
        for k, word in enumerate(phrase[1:], 1):
            at = at[hashes[at + k] == word]
        row = np.searchsorted(found.first, at, side="right") - 1
        inside = at + len(phrase) <= found.first[row + 1]
        for r, first in zip(row[inside].tolist(), (at - found.first[row])[inside].tolist()):
            places[r].append({"label": label, "first": first, "last": first + len(phrase) - 1})
    return places
