import re
from itertools import product

from cdmspark.llm.jobs import URL_RULES
from cdmspark.llm.url_filter import Rule, build_trie, find_rule, judge_urls

RULES = [*URL_RULES, Rule("block", "org", "/a"), Rule("allow", "x.org", ""), Rule("block", "org", "/a/b/")]


def plain(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_equals_plain_search(spark):
    hosts = ["com", "Example.COM", "www.example.com", "a.www.example.com", "badexample.com", "net",
             "a.net", "x.org", "org", "É.org", "", "a..net"]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/fr/", "/es/2#t", "/fr/", "/english", "/ab", "/a/b/c", "?u=/en/"]
    urls = [None, "", "nothing", "/en/", "a://b://c/", *[f"https://{h}{p}" for h, p in product(hosts, paths)]]
    rows = [(i % 50, u, 1, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host int, rule string")
    got = [tuple(r) for r in judge_urls(pages, RULES).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *plain(u, RULES))) for i, u, _, _ in rows)
    assert judge_urls(pages.where("page_id < 0"), RULES).isEmpty()


def test_most_specific_entry_decides():
    trie = build_trie(URL_RULES)
    assert find_rule(trie, "m.www.example.com", "/en/1").verdict == "allow"
    assert find_rule(trie, "m.example.com", "/en/1").verdict == "block"
    assert find_rule(trie, "example.net", "/en/1") is None
