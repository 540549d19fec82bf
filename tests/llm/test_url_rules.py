import random
import re

import pytest

from carteira.llm import url_rules
from carteira.llm.queries import PLACE_RULES

URLS = [
    "http://example.com/en/1?x#y", "https://WWW.Example.com/en/", "https://a.www.example.com/en/x", "http://example.com", "http://example.com/EN/1",
    "http://notexample.com/en/", "http://mynet/es/", "ftp://a.net/es/x", "http://a.net/fr/", "http://a.net/frx/", "http://com/", "x://y://z.com/a",
    "example.com/en/", "", None, "http://x.org/ads/1", "http://x.org/heads/1", "http://spam-farm.org/?q=1", "http://x.com:80/a", "http:///p", "http://example.com?/en/",
]
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = []
    for rule in RULES:
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_the_longest_place_rule_decides(spark):
    pages = spark.createDataFrame([(i % 19, u, "k") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = sorted((tuple(r)[:5] for r in url_rules.judge_pages(pages, PLACE_RULES).collect()), key=str)
    unwanted = {URLS[15], URLS[17]}
    expected = [(i % 19, *plain(u), RULES.get(plain(u)[2], "block" if u in unwanted else "allow")) for i, u in enumerate(URLS)]
    assert got == sorted(expected, key=str)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_rules.judge_urls(pages, []).first().verdict == "allow"
    assert url_rules.judge_pages(pages.limit(0), PLACE_RULES).count() == 0


def test_unwanted_words_count_in_host_names_and_folders(spark):
    blocked = ["http://best-casino.org/", "http://m.POKER.net/a", "http://a.org/x/banners/1.png", "http://a.org/Ads/"]
    allowed = ["http://alphabet.org/", "http://a.org/how-to-stop-spam", "http://a.org/?ads/", "http://downloads.org/ads.html"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    judged = {r.page_id: r.verdict for r in url_rules.judge_pages(pages, []).collect()}
    assert [judged[i] for i in range(8)] == ["block"] * 4 + ["allow"] * 4


def test_place_rule_for_hyphenated_names_and_part_of_a_folder(spark):
    rules = [url_rules.place_rule("my-site.org", "/top-ne", "block")]
    pages = spark.createDataFrame(
        [(1, "http://a.my-site.org/top-news/"), (2, "http://site.org/top-news/"), (3, "http://my-site.org/top-")], "page_id long, url string"
    )
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).collect()} == {1: "block", 2: "allow", 3: "allow"}


def fits(rule, site):
    """Whether a line of a filter list fits ``host/path``, worked out character by character."""
    rule, site = rule.removeprefix("@@").lower(), site.lower()
    host = site.split("/")[0]
    if rule.startswith("||"):
        starts = [0] + [i + 1 for i, c in enumerate(host) if c == "."]
        rule = rule[2:]
    elif rule.startswith("|"):
        starts, rule = [0], rule[1:]
    else:
        starts = range(len(site) + 1)
    ends = rule.endswith("|")
    at = set(starts)
    for c in rule.removesuffix("|"):
        if c == "*":
            at = set(range(min(at), len(site) + 1)) if at else at
        elif c == "^":
            at = {i + 1 for i in at if i < len(site) and not (site[i].isalnum() or site[i] in "_-.%")} | (at & {len(site)})
        else:
            at = {i + 1 for i in at if site[i : i + 1] == c}
    return len(site) in at if ends else bool(at)


@pytest.mark.parametrize("most_sent", [100_000, 0])
def test_filter_lists_match_trying_every_rule(spark, most_sent):
    rng = random.Random(4)
    names = ["ads", "Ad", "shop", "news", "x1", "cdn-2", "a_b", "é"]

    def some(joint, least, most):
        return joint.join(rng.choices(names, k=rng.randint(least, most)))

    sites = sorted({f"{some('.', 1, 3).lower()}.{rng.choice(['com', 'org'])}/{some('/', 0, 3)}" for _ in range(160)})
    lines = {"||shop.com^"}
    while len(lines) < 3000:
        middle = rng.choice([f"{some('.', 1, 2)}.com", some("/", 1, 3), f"{some('.', 1, 1)}.org^{some('*', 1, 2)}", some("^", 2, 3), f"/{some('.', 1, 1)}/"])
        lines.add(("@@" if rng.random() < 0.01 else "") + rng.choice(["||", "||", "|", "", "*"]) + middle + rng.choice(["^", "", "|", "*"]))
    expected = []
    for i, site in enumerate(sites):
        found = [(r.startswith("@@"), len(r), r) for r in lines if fits(r, site)]
        best = max(found, default=None)
        expected.append((i, best and best[2], "block" if best and not best[0] else "allow"))
    remarks = ["! a remark", "[list]", "", None, "  ", "site.com##.banner", "||com^$script", "*", "||"]
    rules = url_rules.filter_rules(spark.createDataFrame([(r,) for r in [*lines, *remarks, "  ||shop.com^ "]], "value string"))
    pages = spark.createDataFrame([(i, f"https://{s}?q=ads") for i, s in enumerate(sites)], "page_id long, url string")
    got = url_rules.judge_urls(pages, rules, most_sent=most_sent).select("page_id", "rule", "verdict")
    assert len({e[2] for e in expected}) == 2
    assert sorted(map(tuple, got.collect())) == expected


def test_place_rules_outrank_filter_lists(spark):
    filters = url_rules.filter_rules(spark.createDataFrame([("@@||example.com^",), ("||good.com^",), ("@@||casino.org^",)], "value string"))
    urls = ["http://example.com/en/a", "http://good.com/", "http://casino.org/", "http://good.org/"]
    got = url_rules.judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), PLACE_RULES, filters)
    assert [(r.rule, r.verdict) for r in got.sort("page_id").collect()] == [("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), (None, "allow")]
