import random

from cadenza.llm.url_filters import PAGE_RULES, judge_urls

RULES = "host string, path string, verdict string"


def expected(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:cut].lower(), rest[cut:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, default))
    return host, path, best[1], best[2]


def test_matches_every_rule_tried_in_turn(spark):
    rng = random.Random(3)
    hosts = ["com", "example.com", "www.example.com", "notexample.com", "a.b.net", "net", "b.net", "EXAMPLE.com"]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "/es/x", "/fr/", "/é/"]
    rules = [*PAGE_RULES, ("example.com", "/en/a/", "allow"), ("b.net", "", "block"), ("example.com", "/e", "block"), ("example.com", "/e", "block")]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/x', '#t'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "http://", "a://b://c/d", "http://example.com\n/en/", *["http://www.example.com/en/hot"] * 300]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, spark.createDataFrame(rules, RULES), spread=4).collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    urls = spark.createDataFrame([("http://a.com/",)], "url string")
    none = spark.createDataFrame([], RULES)
    assert [r.verdict for r in judge_urls(urls, none, default="block").collect()] == ["block"]
    assert judge_urls(urls.limit(0), none).count() == 0


def test_no_python_on_the_executors(spark):
    urls = spark.createDataFrame([("http://a.com/",)], "url string")
    plan = judge_urls(urls, spark.createDataFrame(PAGE_RULES, RULES))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_hosts_of_very_many_labels(spark):
    long = "a." * 100_000 + "example.com"
    rules = [*PAGE_RULES, ("a.a.a.example.com", "/en/x", "allow"), ("a.a.b.example.com", "", "block"), ("", "/", "block"), ("com.", "", "block")]
    urls = [f"http://{long}/en/", f"http://{long}/en/x/y", f"http://b.{long}", "http://a.com./", "http:///", "http://a.b.example.com/", "http://.com/"]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(rules, RULES)).collect()
    assert sorted((r.url, r.host, r.path, r.rule or "", r.verdict) for r in got) == sorted(
        (u, *[x or "" for x in expected(u, rules)]) for u in urls)
