import random
import re

import pytest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts from a small vocabulary, so that passages repeat by chance and on purpose.
VOCABULARY = ["ale", "Bock", "hop", "malt", "öl", "rye", "wit", "yeast", "x", "1"]


def split(text):
    return WORDS.findall(text or "")


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text) rows: random texts, exact and near copies, shared passages, empty, NULL and very long ones."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in VOCABULARY for b in VOCABULARY]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 150))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=70))
    texts += [f"{texts[i]}\n{passage}\t{texts[i + 1]}" for i in range(8)]
    long = pick.choices(words, k=200)
    for _ in range(12):
        near = list(long)
        near[pick.randrange(200)] = "other"
        texts.append(" ".join(near))
    texts += [texts[3]] * 5 + [None, "", "  \n ", "one", "two words", "two words", "ale " * 3000, "a b c d", " ".join(long * 40)]
    pick.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")
