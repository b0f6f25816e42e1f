"""URL rules against a brute-force reading of them."""

import random
import re

from motorlake.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("allow", "a.net", "/es"), Rule("block", "a.net", "/es")]


def brute(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), m[2]) if m else ("", "")
    fits = [(len(r.host + r.path), len(r.host), r.host + r.path, r.verdict) for r in RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, default=None)
    return host, path, best and best[2], best[3] if best else "allow" if host else "block"


def test_matches_brute_force(spark):
    r = random.Random(3)
    part = lambda xs: r.choice(xs)
    urls = ["".join([part(["http", "", "HTTPS"]), part(["://", "://", "//"]), part(["", "www.", "x.", "WWW.", "."]),
                     part(["example.com", "a.net", "net", "com", "Ébc.com", "xcom", ""]),
                     part(["", "/", "/en/", "/en", "/es/1", "?q=/en/", "#x", "/es?x", "//", "\n/en/"]), part(["", "?a", "#b", "://c.net/es/"])])
            for _ in range(1500)] + [None, "", "://", "a" * 50_000, "http://a.net/" + "es/" * 30_000]
    pages = spark.createDataFrame([(i % 700, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id long, url string, digest string, host string")
    got = judge_urls(pages, RULES)
    assert got.columns == ["page_id", "url", "digest", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == brute(row.url), repr(row.url)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, []).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), RULES).count() == 0
