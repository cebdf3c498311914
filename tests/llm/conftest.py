"""A small corpus with the odd cases that text operators meet.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "Sa", "té") for b in ("r", "st", "ng", "x", "lla", "do")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    passage = sentence(rng, 60)
    rows: list[str | None] = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    rows += [rows[3]] * 9  # exact copies
    near = rows[5] + " " + sentence(rng, 200)
    rows += [near, near.replace("bar", "changed", 1), near + " one more", near.upper()]
    rows += [f"{sentence(rng, 15)} {passage} {sentence(rng, 15)}" for _ in range(12)]
    rows += [None, "", " \n\t ", "one", "two words", "日本語 £ € # * |", "a\n\nb\na\na", "x" * 5000, "ab " * 4000]
    rows += [sentence(rng, 30_000)]
    return dict(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus, with extra columns named like results."""
    rows = [(i, t, 0.5, "old", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, kept string, n_words int").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
