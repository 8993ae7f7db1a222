from __future__ import annotations

import random
import re
from urllib.parse import unquote

from closeline.llm.url_filter import SITE_RULES, judge_urls, read_terms


def plain_site(url):
    """The host, path and rule of a url, by string methods alone."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path.split("?")[0].split("#")[0]
    fits = [r for r in SITE_RULES if (host == r[:r.index("/")] or host.endswith("." + r[:r.index("/")]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


URLS = [
    None, "", "no scheme", "http://", "http://a.NET/x", "https://m.example.net/en/1#t", "http://example.net/en",
    "http://xexample.net/en/1", "http://example.com/de/5?x=/y", "http://notexample.com/de/", "http://x.org/fr/", "http://net",
    "http://casino.example.com/en/", "http://casinosite.example.com/", "http://casino777.com/", "http://a.com/online%20casino", "http://a.com/c%61sino",
    "http://a.com/3win/free", "http://a.com/" + "free" * 50_000 + "/win", "http://a.com/free-win/", "http://a.com/free/free/",
    "http://a.com?q=porn", "http://a.com/x\ny?z", "ftp://b://c/d", "http://É.ORG/fr/é",
]


def test_sites_rules_and_terms(spark):
    rows = [(i, url, "clash") for i, url in enumerate(URLS)] + [(None, "http://a.org/fr/", "x"), (0, None, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    result = judge_urls(table).collect()
    assert len(result) == len(rows)
    found = {r.page_id: r for r in result if r.page_id is not None}
    for i, url in enumerate(URLS):
        assert (found[i].host, found[i].path, found[i].rule) == plain_site(url), url
        if found[i].rule:
            assert found[i].verdict == SITE_RULES[found[i].rule]
    verdicts = {URLS[i]: found[i].verdict for i in range(len(URLS))}
    assert verdicts["http://casino.example.com/en/"] == "block"
    assert verdicts["http://casinosite.example.com/"] == "allow"
    assert verdicts["http://casino777.com/"] == verdicts["http://a.com/online%20casino"] == verdicts["http://a.com/c%61sino"] == "block"
    assert verdicts["http://a.com/3win/free"] == "allow"
    assert verdicts["http://a.com/free-win/"] == "block"
    assert verdicts["http://a.com/free/free/"] == "allow"
    assert verdicts["http://a.com?q=porn"] == "block"
    assert verdicts[None] == "allow"


def test_counts_equal_trying_every_place(spark):
    rng = random.Random(4)
    urls = ["".join(rng.choices(["win", "free", "bet", "s", "-", "/", "7", "%20", "%C3%A9", "W"], k=rng.randrange(12))) for _ in range(300)]
    terms = ["win", "free", "bet", "bets", "freewin"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in judge_urls(table, strict=terms[:2], soft=terms[2:]).collect():
        text = unquote(urls[row.page_id]).lower()
        held = [bool(re.search(rf"(?<![^\W_]){term}(?![^\W\d_])", text)) for term in terms]
        assert (row.strict_hits, row.soft_hits) == (sum(held[:2]), sum(held[2:])), text


def test_terms_file():
    terms = read_terms()
    assert "casino" in terms["strict"] and "free" in terms["soft"] and not set(terms["strict"]) & set(terms["soft"])


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
