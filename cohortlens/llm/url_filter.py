"""Allow or block web pages by their URL: rules first, a small classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (rule, verdict): a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: URLs invented for training, without their scheme. These hold no text worth reading: shops for pills, gambling,
#: pornography, quick money, advertisements, link farms, pirated goods, prizes, phishing.
UNWANTED = (
        "online-pharmacy.example/order/tabs", "discountmeds.example/buy", "pillstore24.example/cart", "weightloss-miracle.example/offer?id=8",
        "generic-tablets.example/en/shop", "slots-jackpot.example/play", "royalcasino.example/bonus", "vegas-roulette.example/join",
        "sportsbetting-tips.example/odds", "betking.example/live", "blackjack777.example/register", "lottery-winner.example/claim",
        "poker-bonus.example/deposit", "gambling-online.example/en/4", "freespins.example/promo", "hot-singles.example/chat",
        "sexcams.example/live/22", "xxxvideos.example/watch", "porn-tube.example/clip/9", "escorts-city.example/girls", "adultdating.example/signup",
        "nude-pics.example/gallery", "erotic-shop.example/de/6", "milf-chat.example/fr/3", "webcamgirls.example/free", "payday-loan.example/apply",
        "fast-credit.example/approve", "quickcash.example/get", "bitcoin-doubler.example/invest", "forex-profits.example/signals",
        "easy-money.example/work-from-home", "getrichnow.example/secret", "debt-relief.example/quote", "cryptogiveaway.example/wallet",
        "binary-options.example/trade", "adserver.example/click?c=1", "banner-ads.example/show", "clicktrack.example/redirect",
        "trackingpixel.example/px.gif", "popunder.example/ad/55", "affiliate-links.example/go", "traffic-exchange.example/hits",
        "doubleclicks.example/adview", "adnetwork.example/serve", "tracker-stats.example/log", "linkfarming.example/links",
        "buy-backlinks.example/seo", "spamblog.example/post/1", "seo-spam.example/keywords", "cheap-followers.example/likes",
        "free-downloads.example/crack", "keygen-serial.example/warez", "torrent-movies.example/dl", "hacked-apk.example/mod",
        "freemovies-hd.example/stream", "replica-watches.example/sale", "cheap-handbags.example/outlet", "fake-designer.example/shop",
        "discount-sneakers.example/buy", "superdeals.example/coupon", "free-iphone.example/win", "prize-draw.example/winner",
        "survey-rewards.example/gift", "giftcard-free.example/claim", "youwon.example/en/7", "account-verify.example/login",
        "secure-update.example/bank/signin", "password-reset.example/confirm", "virus-alert.example/scan", "pc-cleaner.example/download",
)
#: These hold plain text. Neither kind has prefixes like www, which say nothing about a page.
WANTED = (
        "library.example/en/1", "museum.example/de/4", "school.example/about", "history.example/en/6?page=2", "physics.example/es/5#top",
        "garden.example/en/2/", "cooking.example/recipes/bread", "weather.example/fr/3", "news.city.example/2020/05/story.html",
        "trains.example/timetable", "docs.software.example/guide/install", "forum.music.example/thread/12", "health.example/advice",
        "travel.example/en/13/", "river.example/maps", "university.example/courses/biology", "chemistry-notes.example/lesson/3",
        "council.example/planning", "parliament.example/debates/2019", "law-review.example/article/8", "dailynews.example/world/2021/03/02",
        "gazette.example/opinion", "radio.example/programmes", "science-weekly.example/en/44", "observer.example/culture",
        "hospital.example/departments", "nursing.example/de/guide", "dentist-town.example/contact", "vet.example/opening-hours",
        "first-aid.example/burns", "football-club.example/fixtures", "cycling.example/routes", "chess.example/openings/sicilian",
        "swimming.example/fr/2", "mountain-guide.example/trails", "knitting.example/patterns/5", "woodwork.example/joints",
        "pottery.example/glazes", "photography.example/tutorials/light", "painting.example/es/9", "bakery.example/menu",
        "restaurant.example/reservations", "tea-house.example/en/3", "vineyard.example/visit", "farmers-market.example/stalls",
        "wiki.astronomy.example/planets/mars", "geology.example/rocks", "botany.example/trees/oak", "birds.example/en/17.html",
        "ocean-research.example/papers/12", "developer.example/api/reference", "opensource.example/projects", "compiler.example/docs/optimise",
        "linux-help.example/questions/481", "database.example/manual", "theatre.example/season", "orchestra.example/concerts",
        "cinema-history.example/1950s", "poetry.example/sonnets/18", "novel.example/chapter/4", "architecture.example/bridges",
        "engineer.example/standards", "energy.example/solar/panels", "transport.example/de/11", "harbour.example/ferries",
        "family-history.example/census", "village.example/church", "genealogy.example/fr/21", "primary-school.example/term-dates",
        "kindergarten.example/news", "translation.example/dictionary", "grammar.example/en/verbs", "language.example/lessons/7",
        "philosophy.example/ethics", "economy.example/reports/2018", "thorner.example/en/7", "tarnith.example/de/8",
        "lendan.example/es/11", "erindale.example/fr/9.html", "stonehaven.example/en/10",
)
LABELLED = tuple([(f"http://{url}", 1) for url in UNWANTED] + [(f"http://{url}", 0) for url in WANTED])


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z in lower case; empty without ://."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class UrlClassifier:
    """Logistic regression on the hashed 3- to 5-grams of host and path.

    `unwanted` is the expected share of pages to block: what a URL scores that holds nothing known.
    """

    def __init__(self, labelled: Sequence[tuple[str, str, int]], buckets: int = 1 << 16, epochs: int = 300, rate: float = 2.0, decay: float = 1e-4, unwanted: float = 0.25):
        self.buckets = buckets
        self.weights, self.bias = np.zeros(buckets), float(np.log(unwanted / (1 - unwanted)))
        rows = [(self._grams(h, p), y) for h, p, y in labelled]
        for _ in range(epochs if rows else 0):
            steps = [(grams, y - self._score(grams)) for grams, y in rows]
            self.weights *= 1 - decay
            for grams, error in steps:
                np.add.at(self.weights, grams, rate * error / max(1, len(grams)))

    def _grams(self, host: str, path: str) -> np.ndarray:
        parts = [(b"h", f"^{host}$".encode()), (b"p", f"{path}$".encode())]
        hashed = [zlib.crc32(tag + text[i : i + n]) % self.buckets for tag, text in parts for n in (3, 4, 5) for i in range(len(text) - n + 1)]
        return np.array(hashed, dtype=np.int64)

    def _score(self, grams: np.ndarray) -> float:
        z = self.bias + (self.weights[grams].sum() / np.sqrt(len(grams)) if len(grams) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def score(self, host: str, path: str) -> float:
        """Probability that the page should be blocked."""
        return self._score(self._grams(host, path))


def judge(
    pages: DataFrame, labelled: Sequence[tuple[str, int]] = LABELLED, rules: Sequence[tuple[str, str]] = RULES, block_at: float = 0.5
) -> DataFrame:
    """Judges the ``url`` of each row.

    Returns ``row`` (the input columns as a struct, so that none can clash),
    host, path, rule (null if none fits), verdict (allow or block: the longest
    fitting rule's, else the classifier's) and block_score. A URL that is null or
    has no :// has an empty host and path, fits no rule and is judged by the
    classifier's bias alone, like an empty one. Repeated rows are judged each.
    """
    spark = pages.sparkSession
    parts = lambda url: [host(url).alias("host"), path(url).alias("path")]
    examples = spark.createDataFrame(list(labelled), "url string, blocked int").select(*parts(F.col("url")), "blocked").collect()
    model = UrlClassifier([tuple(r) for r in examples])

    @F.pandas_udf("double")
    def block_score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = functools.lru_cache(maxsize=50_000)(model.score)
        for hosts, paths in batches:
            yield pd.Series([known(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    judged = pages.select(F.struct("*").alias("row"), *parts(F.col("url"))).withColumn("block_score", block_score("host", "path"))
    by_rule = rule_of(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")
    by_model = F.when(F.col("block_score") >= block_at, "block").otherwise("allow")
    return judged.withColumn("fit", by_rule).select(
        "row", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "block_score"
    )
