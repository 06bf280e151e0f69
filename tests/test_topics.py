"""Topics with enough talks, against all subsets of the talks' tags."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from talkshelf.operators.topics import shared_tag_sets


def _brute(carried, least):
    subsets = {s for tags in carried.values() for n in range(1, len(tags) + 1) for s in combinations(sorted(tags), n)}
    topics = set()
    for subset in subsets:
        mine = [tags for tags in carried.values() if tags >= set(subset)]
        if len(mine) >= least:
            topics.add((tuple(sorted(set.intersection(*mine))), len(mine)))
    return topics


@pytest.mark.parametrize("everywhere", [set(), {"b", "zz"}])
def test_every_topic_is_found_once(spark, everywhere):
    rng = random.Random(len(everywhere))
    carried = {str(i): set(rng.sample(["", "A", "a", "b", "c", "d", "é", "z"], rng.randint(1, 5))) | everywhere for i in range(60)}
    carried |= {str(i): {"p", "q", "r"} | everywhere for i in range(60, 64)}
    rows = [(i, t) for i, tags in carried.items() for t in tags]
    rows += rows[:20] + [(None, "a"), ("1", None), ("unknown", "a")]
    talks = spark.createDataFrame([(i,) for i in carried] + [(None,), ("1",), ("untagged",)], "id string")
    tags = spark.createDataFrame(rows, "id string, tag string")
    for least in (1, 4):
        got = [(tuple(r["tags"]), r["talks"]) for r in shared_tag_sets(talks, tags, least).collect()]
        assert len(got) == len(set(got)) and set(got) == _brute(carried, least)


def test_no_tags_no_topics(spark):
    talks = spark.createDataFrame([("1",)], "id string")
    assert shared_tag_sets(talks, spark.createDataFrame([], "id string, tag string")).count() == 0
