"""Allow or block web addresses: explicit rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path.  Everything
runs as DataFrame expressions and MLlib stages, so no row leaves the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Whole words that mark an unlabelled address as unwanted, in its host or its path.
UNWANTED_WORDS = ["adult", "ads", "adserver", "bets", "betting", "casino", "clickbait", "doorway", "escort", "jackpot", "malware",
                  "payday", "phishing", "pills", "poker", "porn", "roulette", "slots", "spam", "torrent", "viagra", "warez", "xxx"]

# Hand-labelled hosts and paths.  Some wanted ones hold an unwanted word inside a harmless one.
UNWANTED_HOSTS = """
    casino-royal best-casino casinobonus luckyslots free-bets-now sports-bets bets-and-odds pokerstars-deal online-poker
    jackpot-club roulette-tips cheap-pills-shop diet-pills pillsdirect viagra-store adult-videos adult-chat free-porn pornhost
    xxx-clips escort-city spam-links spamfarm doorway-pages ads-server ads-click adserver-one popup-ads warez-depot
    torrent-cracks payday-loans quick-payday clickbait-daily malware-drop phishing-login betting-online
""".split()
WANTED_HOSTS = """
    library news blog.gardening docs university weather recipes museum m.trains www.health alphabets sorbets file-uploads
    downloads-archive threads-and-needles adulthood-study roads-authority breads-of-europe spamalot-theatre townhall maps
    m.cycling www.astronomy school-board choir chess-club botany.research forum.carpentry translations local-history
    tide-tables open-data opera www.pharmacology beads-shop essex-council quilts harbour kitchen-notes wildlife
""".split()
UNWANTED_PATHS = """
    /casino/free-spins /online-casino-bonus /slots/jackpot /bets/today /betting-odds/win /poker/bonus-code /roulette/play
    /cheap-pills/order /buy-viagra-now /diet-pills /adult/videos /xxx/gallery /porn/free /escort/list /payday-loan/apply
    /warez/crack.exe /torrent/keygen /ads/click /adserver/redirect /spam/links
""".split()
WANTED_PATHS = """
    / /catalogue /world/europe /soil/compost /manual/install /courses/physics /today /bread/rye /visit/hours /timetable.html
    /advice/sleep /letters/greek /en/12 /de/345.html /fr/6789/ /es/10 /uploads/report.pdf /downloads/map /threads/42 /about
    /roads/closures /archive/1998/05 /members/adulthood /2024/05/12/budget
""".split()


class Rule(NamedTuple):
    """``action`` for ``host`` and all its subdomains, where the path starts with ``path``."""

    action: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], result: str) -> Column:
    """``result`` ("rule" or "action") of the longest rule that fits, else null.  Equal lengths: the first listed."""
    found = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, rule.host + rule.path if result == "rule" else rule.action).otherwise(found)
    return found


def character_ngrams(text: Column, prefix: str, size: int) -> Column:
    """All character n-grams of ``text`` with ``^`` and ``$`` at its ends, each marked with ``prefix``."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (size - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(size))))


def with_features(urls: DataFrame, url: str, buckets: int) -> DataFrame:
    """Add ``host``, ``path`` and the hashed n-gram counts as ``features``."""
    parts = urls.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    grams = F.concat(*[character_ngrams(F.col("host"), "h:", n) for n in (3, 4, 5)], character_ngrams(F.col("path"), "p:", 3))
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(parts.withColumn("grams", grams)).drop("grams")


def labelled_by_hand() -> list[tuple[str, float]]:
    """Addresses put together from the hand-labelled hosts and paths: 1 is unwanted, 0 is wanted.

    An unwanted part makes an address unwanted.  Unwanted hosts come with wanted paths and the other way
    round, so host and path must each be judged.
    """
    def path(paths: list[str], i: int) -> str:
        return paths[i % len(paths)]

    bad = [(f"https://{h}.example{path(WANTED_PATHS, 5 * i + k)}", 1.0) for i, h in enumerate(UNWANTED_HOSTS) for k in range(3)]
    bad += [(f"http://{h}.example{path(UNWANTED_PATHS, 7 * i + k)}", 1.0) for i, h in enumerate(WANTED_HOSTS) for k in range(3)]
    good = [(f"https://{h}.example{path(WANTED_PATHS, 5 * i + k)}", 0.0) for i, h in enumerate(WANTED_HOSTS) for k in range(6)]
    return bad + good


def sample_labelled_urls(urls: DataFrame, url: str = "url", max_rows: int = 2000) -> DataFrame:
    """A small labelled table: the hand-labelled addresses and at most ``max_rows`` addresses of ``urls``.

    The sampled addresses are those with the smallest hashes, so the sample does not depend on
    partitioning.  They are labelled 1 if one of ``UNWANTED_WORDS`` stands in their host or path as a whole word.
    """
    by_hand = urls.sparkSession.createDataFrame(labelled_by_hand(), "url string, label double")
    place = F.concat(host_of(F.col("url")), F.translate(path_of(F.col("url")), UPPER, LOWER))
    unwanted = place.rlike(f"(^|[^a-z])({'|'.join(UNWANTED_WORDS)})([^a-z]|$)")
    drawn = (urls.select(F.col(url).alias("url")).where(F.col("url").isNotNull())
             .orderBy(F.xxhash64("url"), "url").limit(max_rows)
             .select("url", unwanted.cast("double").alias("label")))
    return by_hand.unionByName(drawn)


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 16, penalty: float = 0.001) -> LogisticRegressionModel:
    """Fit the classifier on ``labelled`` (``url``, ``label`` with 1 for unwanted)."""
    rows = with_features(labelled.where(F.col("label").isNotNull()), "url", buckets).select("features", "label")
    return LogisticRegression(regParam=penalty, maxIter=60, standardization=False).fit(rows)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: list[Rule], id_column: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule`` and ``verdict``.

    A fitting rule decides; otherwise the model does.  A null address, or one without ``://``, has
    an empty host and path and is judged by the model on those.  Repeated rows are judged alike,
    other columns of ``pages`` are ignored, and an empty table gives an empty result.
    """
    rows = with_features(pages.select(F.col(id_column), F.col(url).alias("url")), "url", model.numFeatures)
    scored = model.transform(rows)
    host, path = F.col("host"), F.col("path")
    by_model = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select(
        id_column, "host", "path", matching_rule(host, path, rules, "rule").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "action"), by_model).alias("verdict"))
