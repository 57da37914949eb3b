"""The index of URL rules against trying every rule on every URL; rules and URLs are made up for the test."""

from __future__ import annotations

import random
import re

from shipshape.llm.url_filter import Rule, judge_urls, site_rule


def test_thousands_of_rules_match_as_without_index(spark):
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 300}"
    sites = {(f"{word()}.{rng.choice(['com', 'net', 'org'])}", rng.choice(["", "/", f"/{word()}", f"/{word()}/"])) for _ in range(2000)}
    rules = [site_rule(host, path, rng.choice(["allow", "block"])) for host, path in sorted(sites)] + [Rule("any", "block", r"/x+\d*$", [], 0)]
    urls = [f"https://{rng.choice(['', 'www.', word() + '.'])}{word()}.{rng.choice(['com', 'net', 'org'])}/{word()}/{rng.choice(['', 'x', 'xx7', word()])}" for _ in range(400)]
    urls += [None, "", "no address", "http://", urls[0]]

    def best(url):
        address = re.sub(r"^.*?://", "", url) if url and "://" in url else ""
        found = [(r.rank, len(r.name), r.name) for r in rules if re.search(r.pattern, address)]
        return max(found)[2] if found else None

    table = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    given = spark.createDataFrame(rules, "name string, verdict string, pattern string, literals array<string>, rank int")
    found = {r["page_id"]: r["name"] for r in judge_urls(table, given).collect()}
    assert found == {i: best(u) for i, u in enumerate(urls)} and len(set(found.values())) > 50
