"""Decide which URLs to crawl: fixed rules first, a learned filter for the rest.

The filter is a logistic regression on hashed character n-grams of host and
path. It needs only a small table of labelled URLs and then also knows
variants of what it has seen, such as ``best-casino7`` after ``casino-win``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from promptmeter.llm.text import ascii_lower

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14
BLOCK_ABOVE = 0.5  # log-odds; host names unlike any labelled one come out around 0 or below

# Invented hosts of the kinds that crawls leave out: gambling, medicine and diets, credit, adult content, copies of
# brands and programs, advertising and tracking, bulk mail and link trade.
BLOCKED = """
www.casino-royal.example/play m.casinospin.example/en/2214 best-casino.example/slots www.win-jackpot.example/de/731.html
blog.online-slots.example/vip www.sportsbetting.example/fr/4 m.bet-bonus.example/live poker-club.example/en/5/ roulette24.example/
www.buy-pills.example/order blog.pillshop.example/en/2214 www.discount-meds.example/sale m.diet-miracle.example/de/731.html
cheap-viagra.example/buy weightloss-secret.example/es/12 m.fast-loans.example/fr/4 payday-credit.example/cash
www.easy-cash.example/es/9015/ free-crypto.example/double get-rich-quick.example/en/1 blog.replica-watches.example/sale
www.cheap-replica.example/en/5/ m.adult-cams.example/live www.hot-dating.example/en/2214 xxx-videos.example/watch
free-porn.example/de/731.html sexy-chat.example/fr/88 www.win-prize.example/claim lottery-winner.example/fr/4
www.crack-keygen.example/download warez-torrent.example/en/3/ serial-codes.example/free adserver.example/banner/12
www.banner-ads.example/click m.popup-ads.example/en/7 ad-tracker.example/pixel.gif clicktracking.example/r/2214
www.affiliate-clicks.example/go traffic-exchange.example/de/5 m.free-followers.example/es/9015/ www.seo-backlinks.example/cheap
link-farm.example/en/44 blog.spam-mailer.example/en/5/ bulk-spam.example/list email-blast.example/fr/6 fake-reviews.example/buy
""".split()
ALLOWED = """
www.university.example/research/papers library.example/catalogue/42 news.example/2024/05/report.html blog.gardening.example/tomatoes
docs.software.example/en/guide www.museum.example/fr/visite weather.example/de/berlin m.recipes.example/soup/ wiki.example/Main_Page
www.city-hall.example/services shop.bookstore.example/en/novels forum.cycling.example/thread/881 www.theatre.example/es/programa
health.clinic.example/advice blog.travels.example/rome/ maps.example/route?from=a www.orchestra.example/en/concerts photos.example/album/12
school.example/timetable www.railway.example/en/tickets science.example/articles/1999 www.farmers-market.example/en/44 code.example/project/readme
history.example/en/castles www.hospital.example/contact opera.example/it/stagione www.biology.example/notes/cells astronomy.example/stars
press.example/statement-12 www.parliament.example/debates/7 garden.example/roses m.football.example/results kitchen.example/bread
www.harbour.example/tides blog.painting.example/colour music.example/scores/bach www.mountain-huts.example/de/731.html linguistics.example/verbs
www.smith-and-sons.example/en/2214 m.riverside.example/fr/4 blog.oakwood.example/de/903 brookfield.example/en/5/ www.lindqvist.example/es/9015/
www.hamilton.example/8120 m.moreau.example/fr/9.html blog.steinbach.example/de/66 fernandez.example/es/12 www.northgate.example/en/1
carpentry.example/oak www.bakery.example/order insurance-law.example/en/7 tax-office.example/forms/12 www.language-school.example/de/5
radio.example/live video-lectures.example/watch/3 open-data.example/download games-history.example/play charity.example/en/3/ zoo.example/
""".split()


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start as the rule's."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``. A port or user name counts as part of the host."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    host, path = (F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", part) for part in (1, 2))
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``url`` and ``label`` (1: block)."""
    rows = [("http://" + url, float(label)) for label, urls in ((1, BLOCKED), (0, ALLOWED)) for url in urls]
    return spark.createDataFrame(rows, "url string, label double")


def _grams(host: Column, path: Column) -> Column:
    """Buckets of character n-grams, with the ends of host and path marked and both told apart."""

    def of(text: Column, mark: str) -> Column:
        text = F.concat(F.lit(mark), text, F.lit(mark))

        def grams(size: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
            return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))

        return F.concat(*map(grams, GRAM_SIZES))

    return F.array_distinct(F.transform(F.concat(of(host, "^"), of(path, "|")),
                                        lambda gram: F.pmod(F.xxhash64(gram), F.lit(FEATURES)).cast("int")))


class UrlModel(NamedTuple):
    """Weights of the n-gram buckets; a URL whose sum is above ``BLOCK_ABOVE`` is blocked."""

    bias: float
    weights: list[float]


def fit_filter(labelled: DataFrame, limit: int = 2_000, rounds: int = 1_000, decay: float = 0.01) -> UrlModel:
    """Logistic regression on ``url`` and ``label`` (1: block, 0: allow), by gradient descent.

    At most ``limit`` labelled URLs are used, chosen by a hash of the URL.
    Rows with a null in either column are passed over; without any, nothing is blocked.
    """
    host, path = split_url(F.col("url"))
    rows = (labelled.where("url IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("url"), "label").limit(limit)
            .select(_grams(host, path).alias("grams"), F.col("label").cast("double").alias("label")).collect())
    if not rows:
        return UrlModel(0.0, [0.0] * FEATURES)
    has, labels = np.zeros((len(rows), FEATURES)), np.array([row["label"] for row in rows])
    for own, row in zip(has, rows):
        own[row["grams"]] = 1
    spread = has.std(axis=0)
    scale = np.divide(1, spread, out=np.zeros(FEATURES), where=spread > 0)  # rare n-grams say as much as common ones
    scaled = (has - has.mean(axis=0)) * scale
    # The weights are a sum of labelled rows, so the descent is on one factor for each row instead of one for each n-gram.
    likeness = scaled @ scaled.T
    step = 1 / (0.25 * np.linalg.norm(likeness, 2) / len(rows) + decay + 0.25)
    factors, bias = np.zeros(len(rows)), 0.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(likeness @ factors + bias))) - labels
        factors -= step * (error / len(rows) + decay * factors)
        bias -= step * error.mean()
    weights = scaled.T @ factors
    weights *= scale
    return UrlModel(float(bias - has.mean(axis=0) @ weights), weights.tolist())


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides, the one with the longer host among
    equally long ones; without any, ``rule`` is null and the model decides. A
    null URL or one without ``://`` has an empty host and path and is judged
    like any other. Input columns with the names of the new ones are replaced. Rules become one expression, so
    their list should stay in the hundreds.
    """
    host, path = split_url(F.col(url_col))
    fits, verdicts = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        own = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        fits, verdicts = F.when(own, rule.text).otherwise(fits), F.when(own, rule.verdict).otherwise(verdicts)
    judged = pages.withColumns({"host": host, "path": path})
    weights = F.lit(model.weights)
    total = F.aggregate(_grams(F.col("host"), F.col("path")), F.lit(model.bias), lambda s, gram: s + F.get(weights, gram))
    learned = F.when(total > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.withColumns({"rule": fits, "verdict": F.coalesce(verdicts, learned)})
