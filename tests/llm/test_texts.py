"""Benchmark passages, license notices, quality rules, encoding, scoring, sharding and URL rules."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from maltflow.llm import language_model, licenses, passages, pieces, quality, queries, sharding, urls, words
from tests.llm.conftest import split

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("size", [2, 10])
def test_benchmark_passages(spark, documents, corpus, size):
    pick = random.Random(2)
    items = []
    for i in range(12):
        w = split(pick.choice(corpus)[1])
        at = pick.randrange(max(len(w) - 20, 1))
        items.append((i % 10, " ".join(w[at: at + pick.randint(0, 20)]).upper() if i % 3 else None))
    items += [(20, "two words"), (21, ", ;")]
    windows = {}
    for item, text in items:
        w = ALPHANUMERIC.findall(lower(text))
        for i in range(max(len(w) - size + 1, min(len(w), 1))):
            windows.setdefault(tuple(w[i: i + size]), set()).add(str(item))
    table = spark.createDataFrame(items, "item_id int, text string")
    # Tiny blocks, so that several are searched.
    found = {r.doc_id: r for r in passages.find_passages(documents, table, size=size, block_bytes=50, cut=True).collect()}
    for doc, text in corpus:
        w, hit, names = ALPHANUMERIC.findall(lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i: i + n])):
                    hit.update(range(i, i + n))
                    names |= owners
        r = found[doc]
        assert {i for s in r.spans for i in range(s["first"], s["last"] + 1)} == hit
        assert (r.n_words, r["items"]) == (len(w), sorted(names))
        assert ALPHANUMERIC.findall(lower(r.text)) == [x for i, x in enumerate(w) if i not in hit]


def test_many_more_benchmark_words_than_text():
    """Phrases hold words that no text of the shard has, with codes beyond its largest."""
    phrases = passages.Phrases(["1"], [" ".join(f"w{i}" for i in range(3000))], 2)
    codes = words.Words(pa.array([f"w{i} w{i + 1}" for i in range(0, 3000, 500)]), words.ALPHANUMERIC)
    kept = np.argsort(codes.hashes()[::2])[:1]  # the text whose words have the smallest codes
    text = words.Words(pa.array([f"w{500 * kept[0]} w{500 * kept[0] + 1}"]), words.ALPHANUMERIC)
    assert len(phrases.search(text.hashes(), text.first)[0]) == 1


def test_no_benchmark_items(documents, spark):
    table = spark.createDataFrame([], "item_id int, text string")
    assert not any(r["items"] for r in passages.find_passages(documents, table).collect())


def test_license_notices(spark):
    texts = {
        1: "Licensed under CC BY-NC 4.0. All  rights\nreserved!",
        2: "x Relaesed under the MIT License",  # two letters swapped
        3: "Licensed under the Apache Licence, Version 2",  # another spelling
        4: "released their own license", 5: None, 6: "", 7: "General Public", 8: "License",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r.doc_id: r for r in licenses.find_notices(docs).collect()}
    assert [(p["label"], p["first"], p["last"]) for p in found[1].phrases] == [("cc-by", 2, 3), ("reserved", 7, 9)]
    assert [(n["label"], n["first"], n["last"]) for n in found[2].notices] == [("mit", 1, 5)]
    assert [n["label"] for n in found[3].notices] == ["apache"] and 0.9 < found[3].notices[0]["similarity"] < 1
    assert not any(found[i].phrases or found[i].notices for i in range(4, 9))


def test_quality_statistics(documents, corpus):
    found = {r.doc_id: r for r in quality.judge(documents).collect()}
    for doc, text in corpus:
        w = split(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i: i + 3])] > 1 for j in range(i, i + 3)}
        lines = Counter(line for line in (text or "").split("\n") if split(line))
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_dup_lines == sum(lines.values()) - len(lines)
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert r.kept == (r.failed_rule is None) and not (r.kept and r.base_failed)


def test_cheap_rejecting_rules_come_first(spark, nothing):
    docs = quality.base_statistics(spark.createDataFrame([(i, "a b") for i in range(500)], "doc_id long, text string"))
    slow = quality.F.length(quality.F.repeat("text", 20000)) > 0
    rules = [quality.Rule("never", quality.F.lit(False)), quality.Rule("slow", slow), quality.Rule("fast", quality.F.lit(True))]
    assert quality.cheapest_first(docs, rules)[0].name == "fast"
    assert quality.judge(nothing).collect() == []


def test_encoding_equals_the_library(documents, corpus):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    pick = random.Random(1)
    parts = ["a", "the", " ", "  ", "é", "▁", "😀", "\n", "\r", ";", ")", "==", "中", "<s>", "0", "-"]
    odd = [(1000 + i, "".join(pick.choices(parts, k=pick.randint(0, 40)))) for i in range(400)]
    odd += [(2000 + n, " " * n + "-" * n) for n in range(40)]
    docs = documents.unionByName(documents.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    found = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, model), model).collect()}
    assert found == {r.doc_id: r for r in pieces.encode_and_decode(docs, model).collect()}
    for doc, text in corpus + odd:
        ids = library.encode(text or "")
        assert found[doc].ids == ids
        assert found[doc].decoded == library.decode(ids)


def test_scores(documents, corpus, nothing):
    docs = documents.withColumn("apart", quality.F.col("doc_id") % 4 == 0)
    found = {r.doc_id: r for r in language_model.score_texts(docs, "apart", block_bytes=4000).collect()}
    tokens = {doc: [*split(lower(text)), None] for doc, text in corpus}
    counts = Counter(t for doc, ts in tokens.items() if doc % 4 for t in ts)
    total = sum(counts.values())
    for doc, ts in tokens.items():
        r = found[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in counts for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts))
    apart = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)  # held-out texts are less surprising
    assert language_model.score_texts(nothing.withColumn("apart", quality.F.lit(False)), "apart").collect() == []


def test_shards(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice([1, 5, 90, None])) for i in range(500)]
    table = spark.createDataFrame(rows, "id int, size int").repartition(7)
    found = sorted(sharding.balanced_shards(table, 8, "size", ["id"]).collect())
    totals, slots = Counter(), Counter()
    for r in found:
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        totals[r.shard] += r.size or 0
    assert [r.shard for r in found] == sorted(r.shard for r in found) and len(found) == 500
    assert max(totals.values()) - min(totals.values()) <= 2 * 90
    assert sharding.balanced_shards(table.limit(0), 8, "size", ["id"]).collect() == []


def test_urls(spark):
    """Made-up addresses: pages of one host part are bad, which only the labels tell."""
    cases = {
        "http://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://EXAMPLE.net/de/": ("example.net", "/de/", "net/", "block"),
        "x://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://b.org/fr/2": ("b.org", "/fr/2", "org/fr/", "allow"),
        "http://casino-win.com/new": ("casino-win.com", "/new", None, "block"),
        "http://net": ("net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    labelled = spark.createDataFrame(
        [(f"http://{'casino-win' if i % 4 == 0 else 'good'}.com/{i}", i % 4 == 0) for i in range(80)], "url string, blocked boolean")
    found = urls.judge_urls(pages, labelled).collect()
    urls_of = dict(enumerate(cases))
    assert {urls_of[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert len(urls.judge_urls(pages, labelled.limit(0)).collect()) == len(cases)


def test_pages_learn_from_their_own_documents(spark, tmp_path):
    """Made-up addresses: the path names the document, whose id differs from the page's."""
    ends = ["", "/", ".html", "?page=2", "#top"]
    pages = [(i, f"http://{'casino-win' if i % 4 == 0 else 'good'}.com/en/{i + 1}{ends[i % 5]}") for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(i + 1, 1, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: r.verdict for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: "block" if i % 4 == 0 else "allow" for i in range(80)}
