import re

import pytest

from sluice.llm.queries import URL_RULES, url_verdicts
from sluice.llm.url_filter import judge_pages, spread_trust
from sluice.sources.tables import read_table


def by_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), verdict, rule) for verdict, rule in URL_RULES
            for site, rest in [rule.split("/", 1)]
            if (host == site or host.endswith("." + site)) and path.startswith("/" + rest)]
    return host, path, max(fits)[1:] if fits else None


def test_rules_match_brute_force(spark, tables_dir):
    urls = {r.page_id: r.url for r in read_table(spark, tables_dir, "pages").collect()}
    rows = url_verdicts(spark, tables_dir).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule = by_rule(urls[row.page_id])
        assert (row.host, row.path) == (host, path)
        assert (row.verdict, row.rule) == (rule or (row.verdict, None))


def test_distrust_runs_against_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = spark.createDataFrame(
        [(1, "http://farm.com/a", link("bad.net", "bad.net")), (2, "http://good.org/fr/a", link("fine.com")),
         (3, "http://fine.com/a", link("farm.com")), (4, "HTTP://BAD.net/a", None), (5, None, None),
         (6, "no address", "<a href=//bad.net>"), (6, "http://lone.com?x://y.net/", ""), (7, "ftp://É.NET", "")],
        "page_id long, url string, html string").selectExpr("*", "'a' AS verdict", "1 AS host")
    rows = sorted((r.page_id, r.host, r.verdict) for r in judge_pages(pages, URL_RULES).collect())
    # fine.com links to the farm but good.org vouches for it; an empty path fits no rule.
    assert rows == [(1, "farm.com", "block"), (2, "good.org", "allow"), (3, "fine.com", "allow"),
                    (4, "bad.net", "block"), (5, "", "allow"), (6, "", "allow"), (6, "lone.com", "allow"),
                    (7, "É.net", "allow")]
    assert judge_pages(pages.where("false"), URL_RULES).count() == 0


def test_many_hosts_link_to_a_host_that_was_never_crawled(spark):
    bad, fine = '<a href="http://never-crawled.net/">', '<a href="http://fine.com/">'
    pages = spark.createDataFrame([(i, f"http://site{i}.com/", bad * (i % 3)) for i in range(600)]
                                  + [(600, "http://mostly-fine.com/", bad + fine * 50)], "page_id long, url string, html string")
    blocked = {r.page_id for r in judge_pages(pages, URL_RULES).collect() if r.verdict == "block"}
    assert blocked == {i for i in range(600) if i % 3}


def test_scores_match_a_plain_random_walk(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 3), ("c", "a", 1), ("d", "c", 5)]
    score, doubt = {h: 0.0 for h in "abcd"}, {h: 0.0 for h in "abcd"}
    for _ in range(200):
        doubt = {h: 0.15 * (h == "b") + 0.85 * sum(
            doubt[t] * n / sum(m for x, _, m in links if x == h) for s, t, n in links if s == h) for h in doubt}
        score = {h: 0.15 * (h == "a") + 0.85 * sum(
            score[s] * n / sum(m for x, _, m in links if x == s) for s, t, n in links if t == h) for h in score}
    found = spread_trust(spark.createDataFrame(links, "src string, dst string, links long"),
                         spark.createDataFrame([("a", "trust"), ("b", "distrust")], "host string, kind string"), tolerance=1e-3)
    for row in found.collect():
        assert row.trust == pytest.approx(score[row.host], abs=0.01)
        assert row.distrust == pytest.approx(doubt[row.host], abs=0.01)
