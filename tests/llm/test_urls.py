import re

from revcycle.llm.urls import judge_urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("a.org", "block"), ("a.org/x/page", "allow")]


def plain_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule, verdict in RULES:
        of_host, slash, of_path = rule.partition("/")
        of_path = slash + of_path
        whole = not of_path or of_path.endswith("/") or path == of_path
        if (host == of_host or host.endswith("." + of_host)) and path.startswith(of_path) and whole:
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_check(spark):
    # invented addresses
    urls = [None, "", "no scheme", "http://", "http://com", "http://com/", "https://WWW.Example.COM/en/x?y=/fr/", "http://xcom/",
            "http://example.com/en", "http://m.example.com/en/a/b/c/d", "ftp://x.net/es/#q", "http://x.net/fr/", "http://a.org?x",
            "http://b.a.org/x/page", "http://b.a.org/x/page/2", "http://a://b.com/", "http://É.com/é", "http://a.com:80/",
            "http://x.com/" + "a/" * 3000] * 2
    pages = spark.createDataFrame([(k % 5, u, "old") for k, u in enumerate(urls)], "page_id int, url string, rule string")
    listed = spark.createDataFrame(RULES, "rule string, verdict string")
    for blocks in (1, 2**10):  # one block lets nearly everything through to the exact join
        rows = judge_urls(pages, listed, blocks=blocks).collect()
        assert sorted(map(repr, ((r.url, r.host, r.path, r.rule, r.verdict) for r in rows))) == sorted(
            map(repr, ((u, *plain_verdict(u)) for u in urls)))
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), listed).count() == 0
