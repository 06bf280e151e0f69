"""Small tables for the corpus operators; all texts in these tests are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, words: str = "the cat sat on a mat while it rained over green hills and slow rivers") -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, empty, blank and very long texts, repeats, ties, symbols and other scripts."""
    rng = random.Random(5)
    plain = [sentence(rng, n) for n in (3, 4, 5, 12, 40, 90, 200)]
    near = plain[6].split()
    near[100] = "changed"
    return [
        None, "", " \t\n ", "word", "Word", "a\x00b", "tab\tand\nline", "a  b", "a b", " a b ", "日本語のテキスト 🙂", "x" * 5000,
        "same line\nsame line\n\nother\nsame line", "*** $$$ ||| " * 20, *plain, plain[3], plain[3].replace(" ", "\n"),
        " ".join(near), plain[6].upper(), sentence(rng, 30_000), "one two three four five " * 30, None, "",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    langs, sources = ["en", None, "de"], ["a", "b", None, "a"]
    rows = [(i * 3, t, langs[i % 3], sources[i % 4], len(t or "")) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
