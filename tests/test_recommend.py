"""Free-text search and personal recommendations against plain Python; all names and texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from talkshelf.plans import lookups
from talkshelf.sources.tables import read_table


def plain_words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def plain_search(docs, requests):
    """(request_id, rank) -> (_id, score), scoring every talk for every request."""
    talks = {}
    for i, title, description in set(docs):
        if i is not None:
            talks.setdefault(i, Counter()).update(plain_words(title) + plain_words(description))
    mean = sum(sum(c.values()) for c in talks.values()) / max(1, len(talks))
    holders = Counter(w for c in talks.values() for w in c)
    out = {}
    for request, query, page, size in requests:
        scores = []
        for i, c in talks.items():
            hits = [w for w in set(plain_words(query)) if w in c]
            score = sum(math.log(1 + (len(talks) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w]
                        / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean) for w in hits)
            if hits:
                scores.append((-round(score, 6), i))
        if page >= 1 and size >= 1:
            first = (page - 1) * size
            out |= {(request, first + k + 1): (i, -s) for k, (s, i) in enumerate(sorted(scores)[first : first + size])}
    return out


def test_search_over_the_tables(spark, odd_dir):
    found = {(r["request_id"], r["rank"]): r["_id"] for r in lookups.search_talks_by_text_job(spark, odd_dir).collect()}
    docs = read_table(spark, odd_dir, "archive_later").select("_id", "title", "description").collect()
    requests = read_table(spark, odd_dir, "tag_requests").select("request_id", "tag", "page", "doc_per_page").limit(150).collect()
    want = {k: i for k, (i, _) in plain_search(map(tuple, docs), map(tuple, requests)).items()}
    asked = {r[0] for r in requests}
    assert want == {k: i for k, i in found.items() if k[0] in asked}
