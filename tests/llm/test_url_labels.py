"""The labelled URLs on sites and paths that are not among them; all of these addresses are made up or well known."""

import pytest

from quotewatch.llm.url_filter import judge, learn
from quotewatch.llm.url_labels import ALLOWED, BLOCKED, BLOCKED_PATHS, labelled_urls

WANTED = ["www.bbc.co.uk", "en.wikipedia.org", "www.library.example.net", "yale.edu", "village-bakery.co.uk", "lefigaro.fr"]
UNWANTED = ["goldencasino.com", "luckypoker.net", "freepornmovies.net", "hotsexchat.com", "cheap-viagra.biz", "casinobonus-codes.de"]
UNWANTED_PATHS = ["/online-casino/", "/free-porn-videos/", "/buy-viagra-cheap.html", "/poker-bonus/12", "/payday-loans/apply"]


@pytest.fixture(scope="module")
def blocked(spark):
    """The share of the given URLs that are blocked."""
    weights = learn(labelled_urls(spark))

    def share(hosts, paths):
        urls = [(k, f"https://{h}{p}") for k, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
        found = judge(spark.createDataFrame(urls, "page_id bigint, url string"), [], weights)
        return found.filter("verdict = 'block'").count() / len(urls)

    return share


def test_new_sites(blocked):
    assert not {*WANTED, *UNWANTED} & {*ALLOWED, *BLOCKED}
    assert blocked(WANTED, ["/news/5", "/wiki/Spark", "/en/4711"]) <= 0.1
    assert blocked(UNWANTED, ["/news/5", "/en/4711"]) >= 0.6


def test_new_paths_on_wanted_sites(blocked):
    assert not {*UNWANTED_PATHS} & {*BLOCKED_PATHS}
    assert blocked(WANTED, UNWANTED_PATHS) >= 0.8
