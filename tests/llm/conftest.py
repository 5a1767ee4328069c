from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string, class string, row int"


def sentences(rng: random.Random, n: int) -> list[str]:
    """Invented sentences of eight to twelve invented words."""
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(8, 12))).capitalize() + "." for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, blank, tiny, repeated, near copies, shared passages, one very long."""
    rng = random.Random(5)
    base = " ".join(sentences(rng, 14))
    near = base.replace(base.split()[40], "changed", 1)
    shared = " ".join(sentences(rng, 8))
    lines = "\n".join(["one line of some words here", "another line"] * 12)
    return [
        None, None, "", "", "   \n\t ", "word", "two words", "word", "é ß 漢字 Ünï x", "###$$$ %%% |||", "1234 5678",
        base, base, near, near.upper(), " ".join(sentences(rng, 6)) + " " + shared, shared + "\n" + " ".join(sentences(rng, 5)),
        shared, lines, "same " * 400, "ab" * 900, "ab" * 901, " ".join(sentences(rng, 3000)), "a\x0bb\x0cc\rd", "\U0001f600 emoji \U0001f600",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with null and repeated labels, and columns whose names operators use themselves."""
    rows = [(k * 3, t, [None, "en", "fr"][k % 3], [None, "b", "a", "a"][k % 4], None, -k, "x", None, k) for k, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
