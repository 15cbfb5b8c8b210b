import random

import pytest

SYLLABLES = ["ta", "re", "mi", "so", "lu", "ke", "no", "vi", "pa", "du"]


@pytest.fixture(scope="session")
def prose():
    """Makes made-up sentences: prose(seed, n) gives n words."""
    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Makes a documents table from texts, with extra columns whose names
    clash with those that operators use inside."""
    def make(texts, sources=None, ids=None):
        ids = ids or range(len(texts))
        sources = sources or ["web"] * len(texts)
        rows = [(i, t, s, "x", "x", 1, 2.0) for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, source string, id string, label string,"
                  " size int, target double")
    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank, one word, no letters, non-ASCII, one long word, a
    very long text, and repeats."""
    return [None, "", " \t\n", "word", "?!... 12", "Été ÜBER straße 漢字 🙂 ", "x" * 5000,
            prose(1, 30_000), "word", None, prose(2, 40), prose(2, 40)]
