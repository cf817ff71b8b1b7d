"""The URL filter against rules applied in plain Python, and held-out accuracy."""

from pyspark.sql import functions as F

from stationseries.llm import urls

# Made-up URLs, some of them odd.
URLS = ["http://a.org/x", "HTTP://A.Example.ORG/es/1", "https://example.org/en/17?b=1&c=2", "https://example.org/en/27",
        "http://xexample.org/es/", "http://shop.com/fr/1", "http://shop.com/de/1#top", "http://b.com", "http://b.org?x=/y",
        "no scheme/es/", "", None, "a://b://c.org/", "http://İ.org/ÄB", "http://net/" + "9" * 5000, "http://a.org/x",
        "http://e.org\n/en/1"]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = [i for i, c in enumerate(rest) if c in "/?#"]
        host, rest = (rest[:ends[0]], rest[ends[0]:]) if ends else (rest, "")
        path = rest.split("?")[0].split("#")[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    best = None
    for verdict, name in [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
                          ("allow", "com/fr/"), ("block", "com/de/")]:
        own, start = name.split("/", 1)
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            if best is None or len(name) > len(best[0]):
                best = (name, verdict)
    return host, path, *(best or (None, None))


def test_rules(spark):
    table = spark.createDataFrame([(i, u, i) for i, u in enumerate(URLS)], "page_id long, url string, host int")
    rows = urls.filter_urls(table).select("row.page_id", "host", "path", "rule", "verdict", "score").collect()
    assert len(rows) == len(URLS)
    for row in rows:
        host, path, rule, verdict = plain(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), URLS[row.page_id]
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
        assert 0 <= row.score <= 1


def test_trees_learn_from_the_way_urls_are_written(spark):
    # Made up: blocked URLs have many digits and parameters.
    n = F.col("id")
    good = F.concat(F.lit("http://site.net/"), F.translate(n.cast("string"), "0123456789", "abcdefghij"), F.lit("/story"))
    bad = F.concat(F.lit("http://site.net/"), n * 982451653, F.lit("?id="), n, F.lit("&k=1&v=2"))
    table = spark.range(2000).select(n, F.when(n % 2 == 0, good).otherwise(bad).alias("url"), (n % 2).alias("blocked"))
    judge = urls.learn(table.filter("id % 10 < 6").select("url", "blocked"), sample=500)
    wrong = judge(table.filter("id % 10 >= 6")).filter((F.col("score") >= 0.5) != (F.col("blocked") == 1)).count()
    assert wrong <= 8


def test_without_examples(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert urls.filter_urls(empty).count() == 0
    rows = urls.filter_urls(spark.createDataFrame([(1, "http://a.net/"), (2, None)], empty.schema)).collect()
    assert [r.verdict for r in rows] == ["allow", "allow"]
    rows = urls.filter_urls(spark.createDataFrame([(1, "http://a.net/"), (2, "http://b.com/de/")], empty.schema)).collect()
    assert {r.row.page_id: r.verdict for r in rows} == {1: "block", 2: "block"}
