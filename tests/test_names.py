"""Names a few letters apart, against a comparison of all pairs."""

from __future__ import annotations

import random
from talkshelf.operators.names import near_names


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _brute(names, most):
    pairs = ((a, b, _edits(a.lower(), b.lower())) for a in names for b in names if a < b)
    return {p for p in pairs if p[2] <= most}


def test_no_pair_is_missed(spark):
    rng = random.Random(5)
    names = {"", "a", "É", "é", "𝒳y", "Ann", "ANN", "x" * 400, "x" * 398 + "yz", "x" * 24 + "abc"}
    names |= {"".join(rng.choice("abcé𝒳") for _ in range(rng.randint(1, 7))) for _ in range(150)}
    long = "jean-baptiste de la fontaine"
    for _ in range(60):
        letters = list(long)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "q"])
        names.add("".join(letters))
    rows = spark.createDataFrame([(n,) for n in names] + [(None,), ("Ann",)], "name string")
    for most in (1, 2):
        got = list(map(tuple, near_names(rows, most).collect()))
        assert len(got) == len(set(got)) and set(got) == _brute(names, most)


def test_texts_of_names_are_never_broadcast(spark):
    rows = spark.createDataFrame([("Ann Lee",), ("Anne Lee",)], "name string")
    pairs = near_names(rows)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert list(map(tuple, pairs.collect())) == [("Ann Lee", "Anne Lee", 1)]
