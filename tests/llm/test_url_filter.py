import random
import re

import numpy as np
from pyspark.sql import functions as F

from scorelens.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(url, blocked):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(LOWER)
    fits = [r for r in RULES if f".{host}".endswith("." + r.partition("/")[0])
            and path.startswith("/" + r.partition("/")[2])]
    if fits:
        rule = max(fits, key=len)
        return host, path, rule, RULES[rule]
    bad = any(f".{host}".endswith("." + b) for b in blocked)
    return host, path, None, "block" if bad else "allow"


def urls():
    rng = random.Random(3)
    hosts = ["example.net", "Example.COM", "a.b.example.org", "net", "mynet", "spam-farm.example.com",
             "x.spam-farm.example.com", "bets.io", "fr", "org", "ünet.net"]
    tails = ["", "/", "/en/", "/en", "/EN/1", "/de/7?q=://x/", "/fr/a#b", "?q=/en/", "#/en/", "/en/\n2"]
    made = [f"{rng.choice(['http', 'https', ''])}://{h}{t}" for h in hosts for t in tails]
    return made + [None, "", "example.net/en/", "://", "http:///en/", "a://b://net/", made[0], made[0],
                   "http://" + "a." * 300 + "net/" + "p" * 5000]


def test_matches_brute_force(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate(urls())]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, first string")
    blocked = url_filter.hosts_with_terms(pages, ("spam", "bets"))
    hosts = {r.key for r in blocked.collect()}
    assert hosts == {"spam-farm.example.com", "x.spam-farm.example.com", "bets.io"}
    got = url_filter.judge_urls(pages, RULES, blocked).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [brute(u, hosts) for _, u, *_ in rows]
    assert url_filter.judge_urls(pages.limit(0), RULES, blocked.limit(0)).count() == 0


def test_cascade_is_exact_and_can_be_split(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 3")
    for max_bytes in (1 << 20, 6000):
        cascades = url_filter.build_cascades(listed, universe, max_bytes)
        assert len(cascades) == (1 if max_bytes > 6000 else 3)
        assert all(len(c) > 1 for c in cascades)
        rows = url_filter.mark_listed(universe.select("key", F.array("key").alias("keys")), "keys", cascades, "on")
        assert {r.key for r in rows.where("size(on) > 0").collect()} == {str(i) for i in range(3, 20_000, 7)
                                                                         } & {r.key for r in listed.collect()}


def test_an_empty_cascade_lists_nothing():
    assert not url_filter.listed_by([], np.zeros(3, np.uint64), np.zeros(3, np.uint64)).any()
