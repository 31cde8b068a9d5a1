"""URL verdicts: rules against a plain search for the longest, trees on URLs that were held out."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from orderlake.llm.url_filter import RULES, deciding_rule, judge_urls, train, url_filter_query, url_host, url_path


def expected_rule(url: str | None) -> tuple[str, str, str | None, str | None]:
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_all_pages_follow_the_longest_rule(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
        got = url_filter_query(spark, root).collect()
        assert len(got) == len(urls)
        for r in got:
            host, path, rule, verdict = expected_rule(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if rule else ["allow", "block"])


def test_odd_urls_and_clashing_columns(spark):
    urls = [None, "", "no scheme.org/", "HTTP://Example.ORG?x://y", "x://ÉCOLE.org/es/", "a://b://c.org/", "s://notorg/", "s://org/#/es/", "s://example.org/en/1\n2", "s://a.example.org/es", "s://x.com/" + "a/" * 50_000]
    pages = spark.createDataFrame([(u, "own", 1.5) for u in [*urls, *urls]], "url string, rule string, depth double")
    got = judge_urls(pages).collect()
    assert len(got) == 2 * len(urls) and {r.depth for r in got} == {1.5}
    for r in got:
        host, path, rule, verdict = expected_rule(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
    assert judge_urls(pages.limit(0)).collect() == []


def test_without_labels_all_is_allowed_and_equal_labels_are_passed_on(spark):
    pages = spark.createDataFrame([("s://a.net/x",), (None,)], "url string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"allow"}
    labelled = spark.createDataFrame([("s://b.net/", "block"), ("s://c.net/", None)], "url string, label string")
    assert {r.verdict for r in judge_urls(pages, labelled=labelled).collect()} == {"block"}


def test_trees_predict_held_out_labels(spark, small_root):
    root = small_root.replace("sf0.01", "sf0.1")
    urls = spark.read.parquet(f"{root}/pages.parquet").select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = urls.withColumn("label", deciding_rule(RULES)[1]).where("label IS NOT NULL")
    held_out = F.crc32(F.col("url").cast("binary")) % 5 == 0
    judged = train(labelled.where(~held_out)).predict(labelled.where(held_out))
    right, n, blocked = judged.agg(F.count_if(F.col("label") == F.col("__predicted")), F.count(F.lit(1)), F.count_if(F.col("label") == "block")).first()
    # Always answering "allow" is right for about three quarters.
    assert n > 150 and right / n > 0.9 > 1 - blocked / n
