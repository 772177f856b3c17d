"""URL filter: explicit rules first, then a logistic regression on character n-grams.

Runs on DataFrame functions and Spark's own feature and regression
transformers only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAM = 4

#: Made-up hosts with a verdict each. Every host stands under all of PATHS in the default training table.
BLOCKED_HOSTS = [
    "cheap-meds.test", "www.discount-pills.test", "online-pills.test", "cheap-pharmacy.test", "m.cheap-watches.test",
    "fast-cheap-loans.test", "www.casino-royal.test", "win-casino.test", "blog.mega-casino.test", "live-bets.test",
    "free-bets-today.test", "www.sports-bets.test", "poker-win.test", "free-prizes.test", "free-winner.test",
    "lottery-win.test", "m.spam-links.test", "link-farm.test", "www.content-farm.test", "seo-spam.test",
    "ads-server.test", "click-ads.test", "track-pixel.test", "user-track.test", "popup-ads.test",
    "www.adult-cams.test", "adult-videos.test", "xxx-videos.test", "cracked-software.test", "warez-keygen.test",
]
ALLOWED_HOSTS = [
    "www.city-library.test", "news.dailyherald.test", "blog.gardening.test", "docs.query-engine.test", "www.university.test",
    "museum-of-history.test", "recipes.homekitchen.test", "wiki.openatlas.test", "www.weatherservice.test", "forum.woodworkers.test",
    "m.eveningpost.test", "healthministry.test", "www.courtarchive.test", "blog.traveldiary.test", "schooldistrict.test",
    "journal.botany.test", "www.railway.test", "theatrereview.test", "shop.bookbinder.test", "blog.mathematics.test",
    "www.towncouncil.test", "maps.hiking-trails.test", "sciencetoday.test", "www.languagelessons.test", "m.musicarchive.test",
    "observatory.test", "www.animalshelter.test", "history-podcast.test", "code-tutorials.test", "parliament.test",
    "www.thornton.test", "orchestra.test", "newsletter.economist.test", "blog.northernlights.test", "theother.test",
    "www.heather.test", "anderson.test", "station.test", "blog.edition.test", "m.reading.test",
    "hospital.test", "www.airport.test", "cinema.test", "football.test", "blog.engineer.test",
    "translation.test", "www.insurance.test", "restaurant.test", "m.photography.test", "legislation.test",
]
PATHS = ["/", "/en/12", "/page/3.html"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table: url, verdict."""
    hosts = [(h, "block") for h in BLOCKED_HOSTS] + [(h, "allow") for h in ALLOWED_HOSTS]
    return spark.createDataFrame([(f"http://{h}{path}", verdict) for h, verdict in hosts for path in PATHS], "url string, verdict string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL.

    The host is what stands after the first `://` up to `/`, `?`, `#` or the
    end, with A-Z in lower case; the path follows it up to `?`, `#` or the
    end. Both are empty for a null URL and for one without `://`.
    """
    rest = F.when(url.contains("://"), F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matched_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule `host/path` that fits the host or a parent domain and starts the path, else null."""

    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text, told apart by mark; a shorter text is one n-gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(GRAM - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(GRAM))))


def _featured(frame: DataFrame) -> DataFrame:
    host, path = url_parts(F.col("url"))
    return frame.withColumn("grams", F.concat(_grams(F.concat(F.lit("."), host), "h"), _grams(path, "p")))


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """Trains on a small table of url and verdict (`block` or `allow`)."""
    rows = _featured(labelled.where("url is not null and verdict is not null")).select(
        "grams", (F.col("verdict") == "block").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.01, standardization=False),
    ]).fit(rows)


def filter_urls(pages: DataFrame, allow: list[str], block: list[str], labelled: DataFrame | None = None) -> DataFrame:
    """Judges every page's URL.

    Returns page_id, host, path, rule (the one that decided, else null)
    and verdict (`allow` or `block`). URLs that no rule fits get the model's
    verdict. Null, empty and malformed URLs
    have no host and are judged by the model too; repeated rows are judged
    alike; other columns are ignored; an empty table gives an empty result.
    """
    model = fit_urls(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    judged = model.transform(_featured(pages.select("page_id", "url")))
    host, path = url_parts(F.col("url"))
    rule = matched_rule(F.col("host"), F.col("path"), [*allow, *block])
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return (
        judged.select("page_id", host.alias("host"), path.alias("path"), "prediction")
        .withColumn("rule", rule)
        .withColumn("verdict", F.when(F.col("rule").isin(block), "block").when(F.col("rule").isin(allow), "allow").otherwise(learned))
        .drop("prediction")
    )
