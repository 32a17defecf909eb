"""URL rules case by case, and trust over links against the same sums in plain Python."""

import pytest

from revgraph.llm.host_trust import judged_urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
SCHEMA = "page_id long, url string, html string, host string"

URLS = {
    "http://a.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "https://b.net/q": ("b.net", "/q", "net/", "block"),
    # No rule fits without a path, but half of this host's pages are blocked.
    "https://b.net": ("b.net", "", None, "block"),
    "x://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://w.org/fr/a://b": ("w.org", "/fr/a://b", "org/fr/", "allow"),
    "w.org/fr/": ("", "", None, "allow"),
    "\n http://ÄB.org?x/fr/": ("Äb.org", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(k, url, None, "?") for k, url in enumerate(URLS)], SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, RULES).collect()}
    assert got == dict(enumerate(URLS.values()))


def scores(seeds, links, damping):
    score = dict(seeds)
    for _ in range(200):
        new = dict(seeds)
        for a, b in links:
            new[b] = new.get(b, 0) + damping * score.get(a, 0) / sum(x == a for x, _ in links)
        score = new
    return score


def test_trust_spreads_over_links(spark):
    links = [("good", "fine"), ("fine", "far"), ("shady", "bad"), ("deep", "shady"), ("deep", "fine"), ("far", "good")]
    hosts = ["good", "fine", "far", "bad", "shady", "deep"]
    html = lambda h: " ".join(f'<a HREF="{p}//{b.upper()}/x">' for a, b in links if a == h for p in ("http:", "")) + f'<a href="/own"><img src=http://{h}/>'
    pages = spark.createDataFrame([(k, f"http://{h}/", html(h), "") for k, h in enumerate(hosts)], SCHEMA)
    rules = [("allow", "good", "/"), ("block", "bad", "/")]
    got = {r.host: r for r in judged_urls(pages, rules, steps=100, tolerance=1e-9).collect()}
    trust, distrust = scores({"good": 1.0}, links, 0.85), scores({"bad": 1.0}, [(b, a) for a, b in links], 0.85)
    for h in hosts:
        assert got[h].trust == pytest.approx(trust.get(h, 0), abs=1e-6)
        assert got[h].distrust == pytest.approx(distrust.get(h, 0), abs=1e-6)
    assert {h: got[h].verdict for h in hosts} == {
        "good": "allow", "fine": "allow", "far": "allow", "bad": "block", "shady": "block", "deep": "block"
    }


def test_empty_table(spark):
    assert judged_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0


def test_scores_settle_on_hosts_that_link_in_a_cycle(spark):
    rows = [(1, "http://a.org/", '<a href="http://b.org/">'), (2, "http://b.org/", '<a href="http://a.org/">')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: r.trust for r in judged_urls(pages, [("allow", "a.org", "")]).collect()}
    assert abs(got["a.org"] - 1 / (1 - 0.85**2)) < 1e-3
    assert abs(got["b.org"] - 0.85 / (1 - 0.85**2)) < 1e-3
