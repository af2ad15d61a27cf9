"""URL parts, rules and the classifier on held-out hosts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm import url_filter

# Invented URLs.
CASES = {
    "http://Www.ExamPle.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
    "https://net/": ("net", "/", "net/", "block"),
    "https://a.net": ("a.net", "", None, "allow"),
    "x://example.com/de/?q=://b/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
    "ftp://É.org/fr/x": ("É.org", "/fr/x", "org/fr/", "allow"),
    "http://a.org?u=/fr/": ("a.org", "", None, "allow"),
    "no scheme/net/": ("", "", None, "allow"),
    "http://a\nb.net/\nx#": ("a\nb.net", "/\nx", "net/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(u, "clash") for u in [*CASES, "https://net/"]], "url string, host string")
    got = url_filter.judge(pages).select("row.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(CASES) + 1
    for r in got:
        assert tuple(r)[1:] == CASES[r.url], r


def test_unseen_hosts(spark):
    bad = [f"http://{a}-{b}.example.com/en/{i}" for i, (a, b) in enumerate([("casino", "pills"), ("spam", "bets"), ("free", "casino"), ("cheap", "ads")])]
    good = [f"https://{h}.example.com/en/{i}.html" for i, h in enumerate(["www.theatre", "blog.rivering", "m.thenand", "poetry", "ththre"])]
    pages = spark.createDataFrame([(u,) for u in bad + good], "url string")
    verdicts = {r.url: r.verdict for r in url_filter.judge(pages).select("row.url", "verdict").collect()}
    assert [verdicts[u] for u in bad + good] == ["block"] * 4 + ["allow"] * 5


def test_hosts_left_out_of_training():
    """Each fifth of the labelled URLs is judged by what the others teach; most of their words are new to it."""
    rows = [(*url.removeprefix("http://").partition("/")[::2], label) for url, label in url_filter.LABELLED]
    right = []
    for fold in range(5):
        model = url_filter.UrlClassifier([(h, f"/{p}", label) for i, (h, p, label) in enumerate(rows) if i % 5 != fold])
        right += [(model.score(h, f"/{p}") >= 0.5) == label for i, (h, p, label) in enumerate(rows) if i % 5 == fold]
    assert sum(right) >= 0.65 * len(rows)


def test_without_rows_labels_or_rules(spark):
    pages = spark.createDataFrame([], "url string")
    assert url_filter.judge(pages).count() == 0
    one = url_filter.judge(spark.range(1).select(F.lit("http://a.b/").alias("url")), labelled=[("http://a.b/", 1)], rules=[]).first()
    assert (one.rule, one.verdict) == (None, "block")
