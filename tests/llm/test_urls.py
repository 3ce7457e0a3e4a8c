"""Allow and block lists against a plain search through all entries."""

import random

import pytest

from telemetra.llm import urls

ENTRIES = [
    ("block", "net/"), ("allow", "site.net/en/"), ("block", "site.net/en/1"), ("allow", "a.site.net/"), ("block", "a.site.net/en/12/x"),
    ("allow", "org"), ("block", "shop.org/"), ("block", "/private/"),
]


def closest(host, path):
    fits = []
    for verdict, rule in ENTRIES:
        own, slash, rest = rule.partition("/")
        if (not own or host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fits.append((len(own), len(rest) + len(slash), rule, verdict))
    return max(fits)[2:] if fits else None


def test_the_closest_entry_decides():
    pick, trie = random.Random(2), urls.Trie(ENTRIES)
    for _ in range(4000):
        host = ".".join(pick.choice(["a", "b", "site", "shop", "net", "org", ""]) for _ in range(pick.randint(1, 4)))
        path = "".join("/" + pick.choice(["en", "1", "12", "123", "x", "private", ""]) for _ in range(pick.randint(0, 4)))
        assert trie.find(host, path) == closest(host, path), (host, path)


def test_addresses_of_every_form(spark):
    rows = [(1, "HTTP://A.Site.NET/en/123?q=/x#top"), (2, "http://site.net?x/en/"), (3, None), (4, "no address"), (5, "http://"), (6, "x://É.ORG#a/b"), (7, "http://a//b://c")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, verdict string")
    found = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, ENTRIES, pages.columns, "block").collect()}
    assert found == {
        1: ("a.site.net", "/en/123", "a.site.net/", "allow"), 2: ("site.net", "", None, "block"), 3: ("", "", None, "block"), 4: ("", "", None, "block"),
        5: ("", "", None, "block"), 6: ("É.org", "", "org", "allow"), 7: ("a", "//b://c", None, "block"),
    }
    assert urls.judge(pages.limit(0), ENTRIES, ["page_id"]).count() == 0


def test_lists_are_checked(spark):
    with pytest.raises(ValueError):
        urls.Trie([("maybe", "org/")])
