"""URL verdicts on made-up addresses, compared with every rule and every listed URL tried in turn."""

from __future__ import annotations

import random
import re

from roadsight.llm.url_filter import url_verdicts

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, host string, listed string, best string"


def parts(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (found[1].lower(), found[2]) if found else ("", "")


def canonical(url):
    host, path = parts(url)
    return re.sub(r"^(www|m)\.", "", host) + path.rstrip("/")


def expected(url, rules, blocked):
    host, path = parts(url)
    fitting = [
        (len(h + p), h + p, verdict) for h, p, verdict in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if fitting:
        return host, path, max(fitting)[1], max(fitting)[2]
    listed = canonical(url) and canonical(url) in {canonical(one) for one in blocked}
    return host, path, None, "block" if listed else "allow"


def verdicts(spark, urls, rules, blocked):
    pages = spark.createDataFrame([(i, url, "x", "x", "x") for i, url in enumerate(urls)], PAGES)
    listed = spark.createDataFrame([(url,) for url in blocked], "url string")
    found = url_verdicts(pages, spark.createDataFrame(rules, RULES), listed).orderBy("page_id").collect()
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in found]


def test_verdicts_match_brute_force(spark):
    dice = random.Random(2)
    hosts = ["a.org", "b.a.org", "www.a.org", "xa.org", "M.b.net", "b.net", "net"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/y?to=http://b.net/x", "/y#z"]
    urls = [f"http://{dice.choice(hosts)}{dice.choice(paths)}" for _ in range(300)] + [None, "", "b.net/x", "://", "http:///x"] * 2
    rules = [("a.org", "/x", "block"), ("a.org", "/x/", "allow"), ("org", "/", "allow"), ("a.org", "/x", "allow"), ("b.a.org", "", "block")]
    blocked = ["https://www.b.net/x/", "http://xa.org", None, "b.net/y", "https://www.b.net/x/"]
    assert verdicts(spark, urls, rules, blocked) == [expected(url, rules, blocked) for url in urls]


def test_empty_tables(spark):
    assert verdicts(spark, [], [("org", "/", "block")], ["http://a.org"]) == []
    assert verdicts(spark, ["http://a.org/x"], [], []) == [("a.org", "/x", None, "allow")]
