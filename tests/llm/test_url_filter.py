"""URL verdicts against rules applied one by one, and the learned model on sites it hasn't seen."""

from quotewatch.llm.url_filter import BUCKETS, judge, learn

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "a.example.org", "/"), ("allow", "com", "/fr/")]


def test_rules_and_odd_urls(spark):
    urls = {
        "http://x.example.org/es/1": ("x.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.ORG/es?x=/": ("example.org", "/es", "org/", "allow"),
        "http://b.a.example.org/es/": ("b.a.example.org", "/es/", "example.org/es/", "block"),
        "http://badexample.org": ("badexample.org", "", None, "allow"),
        "ftp://É.com/fr/#a://b": ("É.com", "/fr/", "com/fr/", "allow"),
        "com/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a\nb://c.com?d": ("c.com", "", None, "allow"),
        "http://" + "y" * 5000: ("y" * 5000, "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr("*", "'x' AS host", "'x' AS rule")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, RULES, [0.0] * (BUCKETS + 1)).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    assert judge(pages, [], [0.0] * (BUCKETS + 1)).filter("rule IS NOT NULL").count() == 0
    assert judge(pages.filter("false"), RULES, [0.0] * (BUCKETS + 1)).count() == 0


def test_learned_model_on_new_sites(spark):
    """Site names made up for the test."""
    bad, good = ["casino", "poker", "bets"], ["garden", "music", "books"]
    url = lambda name, k: f"https://{'www.' * (k % 2)}{name}-{'abcdef'[k % 6] * 4}.example/en/{k}"
    rows = [(url(n, k), n in bad) for n in bad + good for k in range(4)] + [(None, True), ("https://x.example", None)]
    weights = learn(spark.createDataFrame(rows, "url string, blocked boolean"))
    new = [(k, url(n, 4 + k)) for k, n in enumerate(bad + good)]
    found = judge(spark.createDataFrame(new, "page_id bigint, url string"), [], weights, sure=0.5).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 3 + ["allow"] * 3
    assert learn(spark.createDataFrame([], "url string, blocked boolean")) == [0.0] * (BUCKETS + 1)
