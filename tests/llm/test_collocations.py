"""Phrases against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from maltflow.llm import collocations as module
from maltflow.llm.collocations import collocations


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            w = re.findall("[^ \t]+", piece)
            totals[lang] += len(w)
            for size in range(1, 5):
                counts[lang].update(tuple(w[i: i + size]) for i in range(len(w) - size + 1))
    found = {}
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = Counter()
        for p in frequent:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i: i + size]] = max(inside[p[i: i + size]], f[p])
        scored = []
        for p in frequent:
            if 100 * inside[p] >= 80 * f[p]:
                continue
            value, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-value, -f[p], " ".join(p).encode(), l, r))
        for rank, (value, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, l, r, totals[lang], -value)
    return found


@pytest.fixture(scope="module")
def talk():
    """Made-up talk in which some words belong together, in two languages, one of them unnamed."""
    pick = random.Random(8)
    chunks = ["pale ale", "Top of the Hops", "öl", "malt", "a", "b,", "c!\n", "wheat\tbeer is", "x \v y", "of the", "ale."]
    rows = [(pick.choice(["en", "de", None]), " ".join(pick.choices(chunks, k=pick.randint(0, 60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", "rare words only"), ("de", "very long " * 4000)]


@pytest.mark.parametrize("least,top", [(30, 2000), (3, 7)])
def test_phrases(spark, talk, least, top):
    table = spark.createDataFrame([(*r, 1) for r in talk], "lang string, text string, key int").repartition(5)
    found = collocations(table, least=least, top=top).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected(talk, least, top)
    assert len({(r.lang, r["rank"]) for r in found}) == len(found)


def test_dense_and_sparse_counts_agree():
    symbols = object.__new__(module.Symbols)
    pick = np.random.default_rng(6)
    keys = pick.integers(0, 1 << 63, 3000, dtype=np.uint64)
    symbols.ranked, symbols.order = keys[:2000], np.argsort(keys[:2000])
    counts, seen = module.PairCounts(symbols, most=20_000), Counter()
    batches = []
    for _ in range(8):
        a, b = (keys[(pick.random(60_000) ** 4 * 3000).astype(int)] for _ in range(2))
        seen.update(zip(a.tolist(), b.tolist()))
        batches += counts.add(a, b)
    assert counts.tiles
    found = Counter()
    for batch in [*batches, *counts.flush()]:
        for _, a, b, n in zip(*(c.to_numpy().view(np.uint64).tolist() for c in batch.columns)):
            found[a, b] += n
    assert found == seen


def test_no_texts(spark, nothing):
    assert collocations(nothing.selectExpr("text", "text as lang")).collect() == []
