"""URL rules against a brute-force version, and exact membership of the filter cascade."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hoopflow.llm.url_filter import BLOCKED_WORDS, build_cascade, judge_urls

RULES = [
    ("org", "block"), ("news.org/free/", "allow"), ("news.org/free/ads", "block"), ("a.b.org/", "allow"), ("shop.net/x/", "block"),
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fitting = []
    for rule, action in RULES:
        name, slash, folder = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + folder):
            fitting.append((len(rule), rule, action))
    if fitting:
        return host, path, *max(fitting)[1:]
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(BLOCKED_WORDS) else "allow"


def test_rules_agree_with_brute_force(spark):
    urls = [
        None, "", "no scheme", "http://", "://ORG", "http://news.org", "http://news.org/free/1?x=/free/ads", "http://m.news.org/free/ads/2",
        "https://x.A.b.org/y#top", "http://borg/", "http://shop.net/x/1", "http://shop.net/x", "http://shop.net?a=/x/", "http://ÉÀ.net/x/",
        "http://cheap-pills.net/", "http://pillsbury.net/", "http://.org/", "http://a..org//", "http://" + "a." * 5000 + "org/" + "b/" * 5000,
        "http://shop.net/x/1",
    ]
    rows = [(i if i else None, url, "h", "r") for i, url in enumerate(urls)]
    # `host` and `rule` clash with columns of the result.
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "block")], "rule string, action string")
    judged = {row.page_id or 0: tuple(row)[1:] for row in judge_urls(pages, rules).collect()}
    assert judged == {i: expected(url) for i, url in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {row.rule for row in judge_urls(pages, rules.limit(0)).collect()} == {None}


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    listed = keys.where("crc32(key) % 50 = 0")
    cascade = build_cascade(listed.unionByName(listed), keys.unionByName(keys.limit(10)))
    assert len(cascade.levels) > 2
    found = keys.where(cascade.contains(F.col("key")))
    assert found.exceptAll(listed).isEmpty() and listed.exceptAll(found).isEmpty()
