"""Near duplicates and repeated passages against brute force."""

import pytest

from maltflow.llm.neardups import near_duplicates
from maltflow.llm.substrings import remove_repeats
from maltflow.llm.suffixes import remove_passages, shared_passages
from tests.llm.conftest import split


def components(corpus):
    sets = {}
    for doc, text in corpus:
        w = [x.lower() if x.isascii() else "".join(c.lower() if c.isascii() else c for c in x) for x in split(text)]
        sets[doc] = {tuple(w[i: i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    least = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {doc: (len(sets[doc]), least[doc], least[doc] == doc) for doc in sets}


def test_near_duplicates(documents, corpus):
    found = {r[0]: tuple(r[1:]) for r in near_duplicates(documents).collect()}
    assert found == components(corpus)


def test_near_duplicates_in_large_nodes(spark):
    """A group of near copies larger than a node is linked through pivots and deeper levels."""
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs, node_size=8).collect()} == {0}


def test_near_duplicates_that_share_a_template(spark):
    """Links among many texts that are nearly, but not quite, as similar as linked ones; none has the smallest id."""
    template = [f"t{i}" for i in range(140)]
    texts = {i: [*template, *(f"own{i}-{k}" for k in range(30))] for i in range(400)}
    linked = {i + 200: i for i in range(1, 150)}
    for b, a in linked.items():
        texts[b][140:150] = texts[a][140:150]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, node_size=8).collect()}
    assert found == {i: linked.get(i, i) for i in texts}


def without_repeats(corpus, size):
    first, left = {}, {}
    for doc, text in corpus:
        w = split(text)
        for i in range(len(w) - size + 1):
            first.setdefault(tuple(w[i: i + size]), doc)
    for doc, text in corpus:
        w, gone = split(text), set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i: i + size])] < doc:
                gone.update(range(i, i + size))
        left[doc] = (len(w), len(gone), [x for i, x in enumerate(w) if i not in gone])
    return left


@pytest.mark.parametrize("size", [3, 13])
def test_substrings(documents, corpus, size):
    rows = remove_repeats(documents, size=size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, split(r.text)) for r in rows} == without_repeats(corpus, size)
    assert all(r.text is None or r.text == " ".join(split(r.text)) for r in rows)


def test_passages(documents, corpus):
    rows = remove_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, split(r.text)) for r in rows} == without_repeats(corpus, 50)


def test_passage_places(documents, corpus):
    texts = dict(corpus)
    found = shared_passages(documents).collect()
    assert found
    for r in found:
        length = r.n + 49
        assert r.source < r.doc
        assert split(texts[r.doc])[r.place: r.place + length] == split(texts[r.source])[r.source_place: r.source_place + length]


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, remove_passages])
def test_no_documents(nothing, operator):
    assert operator(nothing).collect() == []


@pytest.mark.parametrize("operator", [remove_repeats, remove_passages])
def test_columns_of_the_same_name_and_missing_ids(spark, operator):
    docs = spark.createDataFrame([(None, "a b", 7, "n"), (1, "a b", 8, None)], "doc_id long, text string, n_words int, doc string")
    rows = operator(docs).collect()
    assert sorted((str(r.doc_id), r.text, r.n_words, r.n_removed, r.doc) for r in rows) == [("1", "a b", 2, 0, None), ("None", "a b", 2, 0, "n")]
