"""Filtering pages by URL: fixed rules first, then the reputation of the host.

Every page has an outcome: good or bad as a rule says, else bad if its URL holds a word
that is typical of junk, else good.  Hosts differ in their number of pages, so their
rates of good pages are shrunk by empirical Bayes: a suffix towards all pages, a
registered domain towards its suffix, and a host towards its domain.  How strongly each
level pulls is estimated from how much the rates below it differ (beta-binomial, method
of moments).  A page without a rule is allowed if its host's rate is high enough even at
the lower end of its posterior.  Callers with outcomes of their own (complaints, manual
reviews) can pass those to ``host_reputation``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.components import stored
from sightline.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path, like ``example.org/es/``."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host):]


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
# Words that mark a URL as junk.
JUNK_WORDS = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "porn", "spam", "viagra", "xxx")
# Labels under which countries register domains one level further down (as in co.uk).
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
# A host is allowed if its rate is at least this, so many standard deviations down.
LEAST_RATE = 0.5
DEVIATIONS = 1.645
# Limits of how many outcomes a prior can weigh.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1000.0


def url_host(url: Column | str) -> Column:
    """From the first ``://`` up to the path, query or fragment, A-Z in lower case."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column | str, path: Column | str, rules: tuple[Rule, ...]) -> Column:
    """``place`` and ``verdict`` of the longest rule that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    found = F.lit(None).cast("struct<place: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_outcome(url: Column | str, verdict: Column) -> Column:
    """1 for a good page, 0 for a bad one, null without a URL."""
    junk = F.lower(url).rlike(rf"(?<![a-z])(?:{'|'.join(JUNK_WORDS)})(?![a-z])")
    return F.when(verdict == "allow", 1).when(verdict == "block", 0).when(junk, 0).when(~junk, 1)


def public_suffix(host: Column | str) -> Column:
    """The last label of a host, or the last two where a country uses a second level."""
    two = F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(SECOND_LEVEL)})\.[a-z][a-z])(?::\d*)?$", 1)
    return F.when(two != "", two).otherwise(F.regexp_extract(host, r"([^.:]*)(?::\d*)?$", 1))


def registered_domain(host: Column | str) -> Column:
    """The public suffix and the label before it; a bare suffix is its own domain."""
    labels = F.size(F.split(public_suffix(host), r"\.")) + 1
    return F.call_function("substring_index", F.regexp_replace(host, r":\d*$", ""), F.lit("."), -labels)


def _shrunk(level: DataFrame, key: str) -> DataFrame:
    """Adds ``rate`` and its ``weight`` to rows with outcomes ``n``, ``good`` and a ``prior``.

    The prior counts as many outcomes as best explain how the rows' rates differ from it.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    rate = F.col("good") / F.col("n")
    sums = level.where("n > 0").agg(
        F.sum(F.col("n") * (rate - F.col("prior")) ** 2 - spread).alias("excess"), F.sum(spread * (F.col("n") - 1)).alias("scale")
    ).first()
    together = (sums.excess / sums.scale) if sums.scale else 0.0
    weight = min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / together - 1 if together > 0 else MOST_WEIGHT))
    return stored(level.select(
        key, ((F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)).alias("rate"), (F.col("n") + weight).alias("weight")
    ))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, rate, lowest) for every host in ``outcomes`` (host, good).

    ``good`` is 1, 0 or null for a page without an outcome.  ``lowest`` is the lower end
    of the rate's posterior.  Without any outcome the overall rate is a half.
    """
    hosts = stored(
        outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("suffix", public_suffix("host")).withColumn("domain", registered_domain("host"))
    )
    total = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    sums = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)), "suffix")
    domains = _shrunk(
        stored(hosts.groupBy("domain", "suffix").agg(*sums)).join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"),
        "domain",
    )
    rated = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"), "host")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return rated.select("host", "rate", (F.col("rate") - DEVIATIONS * deviation).alias("lowest"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, reputation) for every row of ``pages``.

    Needs page_id and url.  A url that is null or has no ``://`` has an empty host and
    path; such pages share one reputation.  ``rule`` is the rule that decided, or null if
    the host's reputation did.  Other columns are ignored.
    """
    judged = pages.select("page_id", "url", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = judged.withColumn("found", matching_rule("host", "path", rules))
    good = url_outcome("url", F.col("found.verdict"))
    # Stored, with one row per host: adaptive execution can split a host with many pages.
    reputation = stored(host_reputation(judged.select("host", good.alias("good"))))
    by_host = F.when(F.col("lowest") >= LEAST_RATE, "allow").otherwise("block")
    return judged.join(reputation, "host").select(
        "page_id", "host", "path", F.col("found.place").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"), F.col("rate").alias("reputation"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page of the pages table by its URL."""
    return filter_urls(spark.read.parquet(table_path(data_dir, "pages")))
