"""Error rates of the learned URL filter on hosts that its training table lacks."""

import time

import pytest

from promptmeter.llm import url_filter

# Invented for the test.
JUNK = """
mega-casino.example/en/1 casino-bonus77.example/fr/2 slotsheaven.example/de/3 betting-tips.example/es/4 poker-stars-free.example/en/5
jackpot-city.example/en/6 online-pills.example/fr/7 viagra-shop.example/de/8 meds-discount.example/es/9 quick-loans.example/en/10
cash-loans.example/en/11 adult-dating.example/fr/12 porn-videos.example/de/13 replica-bags.example/es/14 keygen-free.example/en/15
torrent-warez.example/en/16 popup-banner.example/fr/17 clickads.example/de/18 spam-tools.example/es/19 cheap-backlinks.example/en/20
""".split()
ORDINARY = """
physics.example/en/1 oldtown.example/fr/2 schneider.example/de/3 poetry.example/es/4 sailing-club.example/en/5 botany.example/en/6
woodwork.example/fr/7 cathedral.example/de/8 marathon.example/es/9 chess.example/en/10 village-hall.example/en/11 geology.example/fr/12
bergmann.example/de/13 archives.example/es/14 choir.example/en/15 ferry.example/en/16 pottery.example/fr/17 observatory.example/de/18
vineyard.example/es/19 translation.example/en/20
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_filter(url_filter.example_urls(spark))


def _blocked(spark, model, urls):
    trained = {url.split("/")[0] for url in url_filter.BLOCKED + url_filter.ALLOWED}
    assert not trained & {url.split("/")[0] for url in urls}
    pages = spark.createDataFrame([(f"https://{url}",) for url in urls], "url string")
    judged = url_filter.judge_urls(pages, [], model)
    return judged.where("verdict = 'block'").count() / len(urls)


def test_most_junk_is_blocked_and_ordinary_sites_stay(spark, model):
    missed, wrong = 1 - _blocked(spark, model, JUNK), _blocked(spark, model, ORDINARY)
    assert missed <= 0.2 and wrong <= 0.1, (missed, wrong)


def test_training_is_quick(spark, model):
    labelled = url_filter.example_urls(spark)
    start = time.process_time()
    url_filter.fit_filter(labelled)
    assert time.process_time() - start < 2


def test_without_labels_nothing_is_blocked(spark):
    none = url_filter.fit_filter(url_filter.example_urls(spark).limit(0))
    assert _blocked(spark, none, JUNK) == 0
