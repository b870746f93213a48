"""Aligned tokens against both libraries' encodings of whole texts."""

import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from maltflow.llm.alignment import TokenizerPair, align_tokenizers


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(rows):
    pair = TokenizerPair(*files())
    found, linked = {}, defaultdict(set)
    for doc, text in rows:
        groups = []
        if text:
            a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
            ends = [[0], [0]]
            for ids, entries, e in zip((a, b), (pair.a_bytes, pair.b_bytes), ends):
                for i in ids:
                    e.append(e[-1] + len(entries[i]))
            if all(b"".join(t[i] for i in ids) == (" " + text).encode() for ids, t in ((a, pair.a_bytes), (b, pair.b_bytes))):
                cuts = [x for x in ends[0] if x in set(ends[1])]
                for low, high in zip(cuts, cuts[1:]):
                    groups.append([ids[e.index(low): e.index(high)] for ids, e in zip((a, b), ends)])
        found[doc] = groups
        for a, b in groups:
            for x in a:
                for y in b:
                    linked[x, y].add(doc)
    best = Counter()
    for (x, _), docs in linked.items():
        best[x] = max(best[x], len(docs))
    result = {}
    for doc, groups in found.items():
        counts = [(x, len(linked[x, y])) for a, b in groups for x in a for y in b]
        result[doc] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(counts),
                       sum(n == best[x] for x, n in counts), sum(n for _, n in counts),
                       ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))
    return result


def test_alignment(spark, corpus):
    pick = random.Random(4)
    parts = ["a", "the", " ", "  ", "é", "▁", "😀", "\n", "\t ", " ", "　", "'s", "中文", "<s>", "<|endoftext|>", "<0x41>", "12", "-"]
    rows = [r for r in corpus if len(r[1] or "") < 5000]
    rows += [(1000 + i, "".join(pick.choices(parts, k=pick.randint(0, 25)))) for i in range(600)]
    rows += [(2000, " "), (2001, "  "), (2002, "a "), (2003, "a  "), (2004, " a"), (2005, "x" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = align_tokenizers(docs, *files(), lot_bytes=5000).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_other_columns_and_no_texts(spark, nothing):
    docs = spark.createDataFrame([(1, "a b", 7, None)], "lot int, text string, n_a int, link string")
    found = align_tokenizers(docs, *files()).collect()
    assert [(r.lot, r.n_a, r.link) for r in found] == [(1, 2, None)]
    assert align_tokenizers(docs.select("text"), *files()).count() == 1
    assert align_tokenizers(nothing, *files()).collect() == []


def test_lots_are_stored_apart(spark):
    """A task with many lots never holds more than one of them in memory to write or read them."""
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    found = align_tokenizers(docs, *files(), lot_bytes=50)
    stored = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in found.inputFiles()]
    sizes = [m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)]
    assert len(sizes) > 10 and set(sizes) == {1}
    assert found.count() == 40
