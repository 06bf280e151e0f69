"""Archives and URL rules on small made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re

import pytest

from talkshelf.llm import archives, url_filter

ONE = "1 0 tests\nURL IP-address Archive-date Content-type Archive-length\n"
TWO = "2 0 tests\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, pages):
    block = {1: ONE, 2: TWO}[version]
    middle = {1: "", 2: " 200 - - 0 tests.arc"}[version]
    out = f"filedesc://tests.arc 0.0.0.0 20240102030405 text/plain{middle} {len(block)}\n{block}\n".encode()
    for number, url, payload in pages:
        content = f"HTTP/1.1 200 OK\r\nX-Record-Number: {number}\r\n\r\n".encode() + payload
        out += f"{url} 10.0.0.1 20240102030405 text/html{middle} {len(content)}\n".encode() + content + b"\n"
    return out


PAGES = [
    (1, "http://a.example/", b"<p>one</p>"), (2, "http://b.example/with space", b""), (3, "http://c.example/", b"<p>one</p>"),
    (4, "http://d.example/", "snö\r\n\r\nWARC/1.0\r\n".encode()), (5, "http://e.example/", b""), (6, "http://f.example/", b"x" * 300_000),
]


def test_archives_survive_conversion(spark, tmp_path):
    old = tmp_path / "arc"
    old.mkdir()
    (old / "a.arc").write_bytes(arc(1, PAGES[3:]))
    (old / "b.arc.gz").write_bytes(gzip.compress(arc(2, PAGES[:3])))
    archives.convert(spark, str(old), str(tmp_path / "warc"))
    rows = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    found = {int(re.search(rb"Number: (\d+)", r["head"])[1]): r for r in rows}
    name = {r["record_id"]: number for number, r in found.items()}
    assert len(rows) == len(PAGES) == len(name)
    for number, url, payload in PAGES:
        r, first = found[number], min(n for n, _, p in PAGES if p == payload)
        assert (r["url"], r["payload_bytes"], r["date"]) == (url, len(payload), "2024-01-02T03:04:05Z")
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["record_type"] == ("response" if first == number else "revisit")
        assert name.get(r["refers_to"]) == (None if first == number else first)
        assert r["payload"] == (payload if first == number else b"")


def test_small_payloads_can_stay_whole(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(1, PAGES))
    archives.convert(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"), min_revisit_bytes=1)
    kinds = [(r["record_type"], r["payload_bytes"]) for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()]
    assert sorted(kinds) == [("response", 0), ("response", 0), ("response", 10), ("response", len(PAGES[3][2])), ("response", 300_000), ("revisit", 10)]


def test_archives_read_in_ranges_stay_in_order(spark, tmp_path):
    """Records of several plain and compressed files that are longer and shorter than a range."""
    pages = [(n, f"http://a.example/{n}", bytes(range(256)) * (n % 40) + b"\n" * (n % 3) + b"\r\n\r\n%d" % n) for n in range(300)]
    (tmp_path / "a.arc").write_bytes(arc(1, pages[:150]))
    (tmp_path / "b.arc").write_bytes(arc(2, pages[150:200]))
    (tmp_path / "c.arc.gz").write_bytes(gzip.compress(arc(1, pages[200:250])) + gzip.compress(b"\n"))
    (tmp_path / "d.arc.gz").write_bytes(gzip.compress(arc(2, pages[250:])))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = archives.read_arc(spark, str(tmp_path)).select("url", "payload").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["url"], bytes(r["payload"])) for r in found) == sorted((url, payload) for _, url, payload in pages)


def test_archives_that_are_cut_short_are_refused():
    whole = arc(1, PAGES[:1])
    assert len(list(archives.arc_records(io.BytesIO(whole)))) == 1
    for broken in (whole[:-5], whole.replace(b"filedesc", b"somewhat"), whole.replace(b"\n1 0 tests", b"\n7 0 tests")):
        with pytest.raises(ValueError):
            list(archives.arc_records(io.BytesIO(broken)))
    assert list(archives.arc_records(io.BytesIO(b""))) == []


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def judged(spark, urls, links=(), rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    links = spark.createDataFrame(list(links), "url string, target string")
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules, links).orderBy("page_id").collect()]


def test_longest_rule_decides(spark):
    found = judged(spark, ["http://Example.COM/en/x?q=/a#f", "https://www.example.com/en/", "http://a.b.example.com/en/",
                           "http://notexample.com/en/", "x://site.net/es/1", "http://site.net", None, "no scheme", "http://", "http://a.com?x://b.net/es/"])
    assert found == [
        ("example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.b.example.com", "/en/", "example.com/en/", "block"), ("notexample.com", "/en/", "com/", "allow"),
        ("site.net", "/es/1", "net/es/", "block"), ("site.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("a.com", "", None, "allow")]


def test_rules_reach_hosts_with_few_and_with_many_urls(spark):
    urls = [f"http://big.net/{'es' if i % 2 else 'x'}/{i}" for i in range(3000)] + [f"http://h{i}.net/es/" for i in range(1500)]
    verdicts = [v for *_, v in judged(spark, urls)]
    assert verdicts == ["block" if i % 2 or i >= 3000 else "allow" for i in range(4500)]


def test_aliases_share_a_decision_and_allowing_wins(spark):
    urls = ["http://a.org/1", "http://b.org/2", "http://c.org/3", "http://d.org/4", "http://e.org/5"]
    links = [("http://a.org/1", "http://b.org/2"), ("http://b.org/2", "http://x.net/es/"),
             ("http://c.org/3", "http://y.net/es/"), ("http://c.org/3", "http://d.org/4"), ("http://d.org/4", "http://ok.com/")]
    assert [v for *_, v in judged(spark, urls, links)] == ["block", "block", "allow", "allow", "allow"]
    assert judged(spark, []) == []


def test_pages_that_differ_in_their_query_are_no_aliases(spark):
    urls = ["http://a.org/article?id=1#top", "http://a.org/article?id=2", "http://a.org/article", "http://b.org/?id=1"]
    links = [("http://a.org/article?id=1", "http://x.net/es/?p=1"), ("http://b.org/?id=1", "http://a.org/article?id=1#end")]
    assert [v for *_, v in judged(spark, urls, links)] == ["block", "allow", "allow", "block"]


def test_escaped_links_lead_to_the_same_page(spark):
    page = '<link rel="canonical" href="http://a.org/?a=1&amp;b=2&#38;copy=3&copy=4">'
    found = url_filter.alias_links(spark.createDataFrame([("http://b.org/", page)], "url string, html string")).collect()
    assert [r["target"] for r in found] == ["http://a.org/?a=1&b=2&copy=3&copy=4"]


def test_links_are_resolved_against_their_page(spark):
    page = "http://a.org/en/x/page?q=1"
    want = {
        "y.html": "http://a.org/en/x/y.html", "../es/a": "http://a.org/en/es/a", "../../../..": "http://a.org/", "./": "http://a.org/en/x/",
        "?p=1": "http://a.org/en/x/page?p=1", "#top": page, "//b.org": "http://b.org/", "/z/./w?u=http://c.org/": "http://a.org/z/w?u=http://c.org/",
        "https://b.org/a/../b": "https://b.org/b", "go?u=http://c.org/": "http://a.org/en/x/go?u=http://c.org/", "mailto:me": None}
    rows = [(page, f'<link rel=canonical href="{link}">') for link in want]
    rows += [("http://a.org", "<meta http-equiv=refresh content='0; url=y'>"), (page, '<base href="/es/"><link rel=canonical href="y">'),
             (None, '<link rel=canonical href="y">')]
    found = url_filter.alias_links(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()
    assert [r["target"] for r in found] == [*want.values(), "http://a.org/y", "http://a.org/es/y", None]


def test_a_host_alone_is_its_first_page(spark):
    urls = ["http://a.org", "http://b.org/", "http://c.org"]
    links = [("http://a.org/", "http://x.net/es/"), ("http://b.org", "http://a.org"), ("http://c.org", "http://ok.com")]
    assert [v for *_, v in judged(spark, urls, links)] == ["block", "block", "allow"]


def test_alias_links_come_from_the_pages(spark):
    rows = [("http://a.org/x", '<LINK href="/y" rel="canonical">'), ("http://b.org/", "<meta http-equiv=refresh content='0; url=http://c.org/z'>"),
            ("http://d.org/", None), (None, "<p>")]
    found = url_filter.alias_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {("http://a.org/x", "http://a.org/y"), ("http://b.org/", "http://c.org/z")}
