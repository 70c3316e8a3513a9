from kernelwise.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), (None, "/", "block")]
URLS = [
    None, "", "no scheme", "http://", "http:///x", "http://Sub.Example.ORG/es/1?q#f", "https://example.org/en/19", "https://myexample.org/en/19",
    "http://org", "http://org/", "http://a.b.com/de/x", "http://a.com?x=/de/", "http://a.com/DE/", "http://x.org/a://b", "HTTP://É.org/é/", "http://org/",
    "http://example.org." , "http://a..org/x" + "y" * 5000,
]


def judged(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, key=lambda r: len(r[0]), default=(None, "allow")))


def test_rules_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS)], "page_id long, url string, host string, best long")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.url_host, r.url_path, r.url_rule, r.url_verdict) for r in found] == [judged(u) for u in URLS]
    assert [r.host for r in found] == ["x"] * len(URLS)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.url_verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
