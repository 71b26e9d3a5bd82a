"""Judge pages by url: fixed rules first, then the reputation of the host.

Reputation comes from pages with a known outcome.  Most hosts have few, so their
share of bad pages is shrunk towards that of the registered domain, which in turn
is shrunk towards that of the suffix and the whole web.  How strongly follows from
how much groups of a level differ (beta-binomial priors, fitted by moments).  A
host is blocked when even the lower bound of its bad share is too high.  A host
without a known page is judged as its domain, or else as its suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A host is blocked if its share of bad pages lies above this, at two standard deviations.
MOST_BAD = 0.5
DEVIATIONS = 2.0


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host, path = F.col("host"), F.col("path")
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty where the url is null or has no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def prior_strength(groups: DataFrame) -> float:
    """Pages that the prior of a level is worth, from ``n`` and ``bad`` of its groups."""
    total = groups.agg(F.sum("bad") / F.sum("n")).first()[0]
    if not total or total == 1:
        return 100.0
    k, n, squares, spread = groups.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - total, 2))
    ).first()
    rest = n - squares / n - (k - 1)
    shared = (spread / (total * (1 - total)) - (k - 1)) / rest if rest > 0 else 0.0
    return min(1000.0, max(1.0, 1 / shared - 1)) if shared > 0 else 1000.0


def with_domain_and_suffix(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of ``host``; a numeric address is its own."""
    name = F.regexp_replace("host", ":[0-9]*$", "")
    address = name.rlike(r"^([0-9.]+|\[.*\])$")
    return hosts.withColumns({c: F.when(address, name).otherwise(F.substring_index(name, ".", n)) for c, n in (("domain", -2), ("suffix", -1))})


def reputations(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hosts, domains and suffixes with their labelled pages ``n``, ``bad_share`` and its ``lower`` bound.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) per labelled page; nulls are ignored.
    """
    hosts = outcomes.where("host <> '' and bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = with_domain_and_suffix(hosts)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    all_pages = suffixes.agg(F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0))).first()[0]

    def judged(groups: DataFrame, level: str, strength: float, towards: Column) -> DataFrame:
        share = (F.col("bad") + strength * towards) / (F.col("n") + strength)
        deviation = F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
        return groups.select(level, "n", share.alias("bad_share"), (share - DEVIATIONS * deviation).alias("lower"))

    by_suffix = judged(suffixes, "suffix", prior_strength(suffixes), F.lit(all_pages))
    prior = by_suffix.select("suffix", F.col("bad_share").alias("prior"))
    by_domain = judged(domains.join(prior, "suffix"), "domain", prior_strength(domains), F.col("prior"))
    prior = by_domain.select("domain", F.col("bad_share").alias("prior"))
    return judged(hosts.join(prior, "domain"), "host", prior_strength(hosts), F.col("prior")), by_domain, by_suffix


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The hosts of ``reputations``."""
    return reputations(outcomes)[0]


def reputation_of(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``bad_share`` and ``lower`` of every ``host``, from the closest level that has labelled pages."""
    hosts = with_domain_and_suffix(hosts.where("host <> ''").select("host").distinct())
    levels = ("host", "domain", "suffix")
    for level, known in zip(levels, reputations(outcomes)):
        hosts = hosts.join(known.select(level, F.struct("bad_share", "lower").alias(f"by_{level}")), level, "left")
    return hosts.select("host", F.coalesce(*(f"by_{level}" for level in levels)).alias("known")).select("host", "known.*")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` of every page.

    The longest fitting rule decides.  Other pages follow the reputation of their host from
    ``outcomes(page_id, bad)``, or of its domain or suffix where the host has no labelled page.
    Hosts whose suffix has none either are allowed.
    """
    pages = with_host_and_path(pages.select("page_id", "url"))
    known = pages.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id")
    reputation = reputation_of(pages, known)
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("lower") > MOST_BAD, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(r.fits(), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    return pages.join(reputation, "host", "left").select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "bad_share")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of pages whose url path ends in the number of a labelled document.

    A page is bad if its document is of low quality or toxic.
    """
    number = F.regexp_extract("path", "/([0-9]{1,18})[^0-9]*$", 1)
    numbered = with_host_and_path(pages.select("page_id", "url")).select("page_id", F.when(number != "", number.cast("long")).alias("doc_id"))
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    outcomes = labels.where("quality is not null or toxic is not null").groupBy("doc_id").agg(F.max(bad.cast("int")).alias("bad"))
    return numbered.join(outcomes, "doc_id").select("page_id", "bad")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every row of ``pages``."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages, page_outcomes(pages, spark.read.parquet(table_path(data_dir, "labels"))))
