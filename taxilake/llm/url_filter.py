"""Allowing and blocking urls: rules by host and path, and a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It is fitted on a small table of labelled urls.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import hashed_ngrams
from .linear import fit_logistic, logistic

#: (host, path, verdict). A rule covers the host and its subdomains, and paths that start with its own.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Labelled urls to start from, invented for this purpose: hosts and paths of unwanted sites ...
BLOCKED_URLS = """
casino-royal.test/play casino-bonus.test/en/1 bestcasino.test/win online-casino.test/slots/77 win-casino.test/fr/12
poker-king.test/table free-poker.test/en/9 slots-jackpot.test/spin jackpot-win.test/de/4 lucky-win.test/es/310
bets-today.test/odds free-bet.test/en/88 sports-bets.test/live betting-tips.test/fr/5 best-bets.test/en/2207
cheap-meds.test/buy pills-online.test/en/3 buy-pills.test/order cheap-viagra.test/de/7 pharmacy-cheap.test/es/41
diet-pills.test/now cheap-cialis.test/en/1500 cheap-replica.test/watches cheap-loans.test/apply payday-loans.test/fr/2
adult-video.test/watch adult-chat.test/en/6 xxx-tube.test/v/12 hot-adult.test/de/19 porn-free.test/es/3 sex-cams.test/live
adult-dating.test/en/404 xxx-adult.test/pics/8 nude-pics.test/en/77 escort-x.test/city
spam-mail.test/send link-farm.test/en/5 linkfarm.test/de/90 spam-links.test/seo seo-farm.test/es/8 content-farm.test/en/31
spammer.test/list article-spam.test/fr/66 backlink-farm.test/buy
ads-server.test/click track-ads.test/pixel ad-tracker.test/en/2 click-track.test/redirect adserver.test/banner/9
tracking-pixel.test/t ads-click.test/fr/71 popup-ads.test/de/3 track-click.test/en/630
free-prizes.test/claim win-iphone.test/en/1 free-money.test/now get-rich.test/fast crack-keygen.test/download
warez-free.test/en/14 torrent-cracks.test/de/5 fake-rolex.test/shop
"""
#: ... and of ordinary ones.
ALLOWED_URLS = """
library.test/catalogue www.townhall.test/services/permits museum.test/en/12 blog.gardener.test/2020/tomatoes
university.test/research/papers news.morning.test/fr/339 weather.test/de/8 recipes.test/soup/lentil
www.hospital.test/departments theatre.test/es/77 history.test/en/1066 science.test/articles/stars
docs.software.test/manual/install maps.test/route m.travel.test/en/20551 school.test/lessons/maths
www.bookshop.test/novels/new birds.test/species/robin blog.thinker.test/en/4410 forum.cyclists.test/thread/902
kitchen.test/tools rivers.test/fr/1812 www.orchestra.test/concerts cinema.test/programme
charity.test/about parliament.test/debates/7 m.trains.test/timetable www.farmers.test/harvest
earth.test/en/23 north.test/de/507 weaving.test/es/31 thunder.test/en/880 another.test/fr/64 within.test/en/9183
gathering.test/en/40 motion.test/es/612 the-herald.test/en/72 stone.test/de/2001 station.test/fr/90
blog.mountain.test/en/18320.html www.ocean.test/es/45/ m.harbour.test/de/711.html reason.test/en/29514
question.test/forum painters.test/gallery/5 observatory.test/en/3007 www.village.test/news
letters.test/en/114 thinking.test/en/86 ethnology.test/de/15 nation.test/en/33507 the-nation.test/fr/400
reading.test/books/2 writing.test/en/51 running.test/clubs garden.test/en/6 teaching.test/de/2700
"""

BUCKETS = 32768
NGRAMS = (3, 4)
ROWS_AT_ONCE = 256


def url_host(url: Column) -> Column:
    """After the first :// up to / ? # or the end, A-Z lower-cased; empty for other urls and null."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty for urls without :// and null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule (host and path, as text) and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_host, own_path, own_verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(own_path)
        rule = F.when(fits, F.lit(own_host + own_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(own_verdict)).otherwise(verdict)
    return rule, verdict


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled urls above: url, blocked."""
    rows = [(f"https://{url}", blocked) for urls, blocked in ((BLOCKED_URLS, True), (ALLOWED_URLS, False))
            for url in urls.split()]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def train_url_classifier(labelled: DataFrame, at_most: int = 5000) -> np.ndarray:
    """Fit on a table of url and blocked, which must be small: more than ``at_most`` rows are refused.

    Rows with a null are not used. Without both kinds of url, nothing is blocked.
    """
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("text"), "blocked").limit(at_most + 1).collect()
    if len(rows) > at_most:
        raise ValueError(f"the table of labelled urls has more than {at_most} rows")
    blocked = np.array([row["blocked"] for row in rows], bool)
    if blocked.all() or not blocked.any():
        return np.append(np.zeros(BUCKETS), -1.0)
    x = _features(pa.array([row["text"] for row in rows], pa.string()))
    # In the space that the rows span, the same regression has as many weights as rows.
    left, size, right = np.linalg.svd(x, full_matrices=False)
    fitted = fit_logistic(left * size, blocked, ridge=0.02)
    return np.append(fitted[:-1] @ right, fitted[-1])


def _features(texts: pa.Array) -> np.ndarray:
    counts = np.minimum(hashed_ngrams(texts, NGRAMS, BUCKETS), 1)
    return counts / np.sqrt(np.maximum(counts.sum(1, keepdims=True), 1))


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every url: page_id, host, path, rule, verdict, blocked_chance.

    The longest fitting rule decides, else the classifier. Null urls and urls
    without :// have an empty host and path. Every input row gives one row,
    repeated ones too; other columns are ignored.
    """
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = pa.array([h + p for h, p in zip(part["host"].to_pylist(), part["path"].to_pylist(),
                                                        strict=True)], pa.string())
                chance = logistic(_features(texts) @ weights[:-1] + weights[-1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)],
                                                 ["page_id", "host", "path", "blocked_chance"])

    kind = pages.schema["page_id"].dataType.simpleString()
    classified = parts.mapInArrow(classify, f"page_id {kind}, host string, path string, blocked_chance double")
    guessed = F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow")
    return classified.select("page_id", "host", "path", rule.alias("rule"),
                             F.coalesce(ruled, guessed).alias("verdict"), "blocked_chance")


def page_url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url, by the rules and the classifier of this module."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), train_url_classifier(labelled_urls(spark)))
