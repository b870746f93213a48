"""Exact copies against brute force, and the trie that compares whole texts."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from maltflow.llm.copies import PatriciaTrie, exact_copies


def test_trie_tells_all_texts_apart():
    pick = random.Random(3)
    texts = ["".join(pick.choices("ab", k=pick.randint(0, 9))).encode() for _ in range(3000)]
    trie, first = PatriciaTrie(), {}
    for i, text in enumerate(texts):
        assert trie.owner(text, i) == first.setdefault(text, i)


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return {doc: (max(g), len(g), doc == max(g)) for g in groups.values() for doc in g}


def test_copies(documents, corpus):
    for hot_rows in (250, 2):  # with 2, most groups are dealt over several tasks
        found = exact_copies(documents, hot_rows=hot_rows).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected(corpus)
        assert len(found) == len(corpus)


def test_a_large_group(spark):
    rows = [(i, "same text" if i % 3 else f"text {i % 40}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = exact_copies(docs, hot_rows=50).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected(rows)


def test_missing_and_repeated_ids_and_clashing_names(spark, nothing):
    rows = [(None, "a", 1), (1, "a", 2), (2, "a", 3), (2, "a", 4), (3, None, 5), (4, "", 6), (2, "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n int")
    for name in ("key", "part", "row", "id", "owner", "flag", "_slot", "_Word", "_mask", "hot", "keep_id"):
        table = docs.withColumn(name, F.col("n"))
        found = sorted(exact_copies(table).collect(), key=lambda r: r.n)
        assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found] == [
            (None, None, 1, True), (1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (2, 2, 1, True)]
        assert name == "keep_id" or [r[name] for r in found] == list(range(1, 8))
    assert exact_copies(nothing).collect() == []
