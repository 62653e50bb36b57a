"""URL filters: listed rules first, then the reputation of the host.

Pages with a known outcome (bad or not) vote on their host.  A host with few
such pages says little by itself, so its share of bad pages is shrunk through
beta-binomial priors: from host to registered domain, from there to public
suffix, and from there to all pages.  How much each level trusts the one above
is estimated from how much its members differ (empirical Bayes).  A host is
blocked when even the lower bound of its bad share is above the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host, then ``/`` and the start of a path: ``example.com/en/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


#: The rules the page job applies.
PAGE_RULES = (
    Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"), Rule("block", "net/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (verdict, pattern); null if none does."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        both = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))
        found = F.when(rule.fits(host, path), both).otherwise(found)
    return found


def public_suffixes() -> list[str]:
    """The rules of the public suffix list (publicsuffix.org) kept beside this module."""
    lines = Path(__file__).with_name("public_suffix_list.txt").read_text("utf-8").splitlines()
    return [line.split()[0] for line in lines if line.strip() and not line.startswith("//")]


def suffix_table(spark: SparkSession, rules: Iterable[str]) -> DataFrame:
    """``end`` of a host, and how many ``labels`` of a host with that end are public suffix.

    A rule may start with ``*.`` for any label, or with ``!`` for an ``exception``
    to such a rule.  Names beyond ASCII are also there as they stand in URLs.
    """
    rows = set()
    for rule in rules:
        end = rule.removeprefix("!").removeprefix("*.")
        labels = end.split(".")
        size = len(labels) + rule.startswith("*.") - rule.startswith("!")
        coded = ".".join(x if x.isascii() else "xn--" + x.encode("punycode").decode() for x in labels)
        rows |= {(name, rule.startswith("!"), size) for name in (end, coded)}
    return spark.createDataFrame(sorted(rows), "end string, exception boolean, labels int")


def with_domains(hosts: DataFrame, suffixes: Iterable[str] | None = None) -> DataFrame:
    """Adds ``suffix``, the longest public suffix that fits a host, and ``domain``, one label more.

    ``hosts`` has one row per ``host``.  A port does not count.  Without a rule that
    fits, the last label is the suffix.
    """
    table = suffix_table(hosts.sparkSession, public_suffixes() if suffixes is None else suffixes)
    most = table.agg(F.max(F.size(F.split("end", r"\.")))).first()[0] or 0
    name = F.regexp_replace("host", r":\d*\z", "")
    ends = F.array_distinct(F.array(*[F.substring_index(name, ".", -k) for k in range(1, most + 1)]).cast("array<string>"))
    fits = hosts.select("host", F.explode(ends).alias("end")).join(F.broadcast(table), "end").groupBy("host").agg(
        F.max(F.struct("exception", "labels"))["labels"].alias("labels"))
    last = lambda n: F.call_function("substring_index", name, F.lit("."), -n)
    labels = F.coalesce("labels", F.lit(1))
    return hosts.join(fits, "host", "left").withColumns({"suffix": last(labels), "domain": last(labels + 1)}).drop("labels")


def _shrunk(level: DataFrame) -> DataFrame:
    """Adds ``a`` and ``b``, the posterior of each row's bad share.

    Rows hold ``n`` outcomes, ``bad`` of them, and ``prior``, the share one level
    up.  The weight of the prior follows from the correlation of outcomes within
    a row, by the method of moments.
    """
    p = F.col("prior")
    one = level.agg(
        F.sum(F.when(F.col("n") > 0, (F.col("bad") - F.col("n") * p) ** 2 / F.col("n") / (p * (1 - p)))).alias("spread"),
        F.sum(F.signum("n")).alias("rows"), F.sum("n").alias("n")).first()
    extra = (one["n"] or 0) - (one["rows"] or 0)
    correlation = ((one["spread"] or 0) - one["rows"]) / extra if extra > 0 else 0.0
    correlation = min(max(correlation, 0.001), 0.9)
    weight = 1 / correlation - 1
    return level.withColumns({"a": F.col("bad") + weight * p, "b": F.col("n") - F.col("bad") + weight * (1 - p)})


def host_reputation(outcomes: DataFrame, deviations: float = 2.0,
                    suffixes: Iterable[str] | None = None) -> DataFrame:
    """Per host: ``n_outcomes`` and ``bad_at_least``, a lower bound of its bad share.

    ``outcomes`` has ``host`` and ``bad`` (1, 0 or null if unknown).  ``suffixes``
    are rules as in the public suffix list, which is the default.
    """
    hosts = saved(with_domains(outcomes.groupBy("host").agg(
        F.count("bad").cast("double").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad")), suffixes),
        "host-outcomes")
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    share = ((total[1] or 0.0) + 0.5) / ((total[0] or 0.0) + 1)
    add = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    mean = (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*add).withColumn("prior", F.lit(share)))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*add).join(suffixes.select("suffix", mean), "suffix"))
    posterior = _shrunk(hosts.join(domains.select("suffix", "domain", mean), ["suffix", "domain"]))
    a, b = F.col("a"), F.col("b")
    deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return posterior.select("host", F.col("n").cast("long").alias("n_outcomes"),
                            (a / (a + b) - deviations * deviation).alias("bad_at_least"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule],
                limit: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``outcomes`` has at most one row per ``page_id`` with ``bad``.  A null url, or
    one without ``://``, has an empty host and path, and counts as a host like
    any other.  Repeated pages stay repeated.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    voted = parts.join(outcomes.select("page_id", "bad"), "page_id", "left")
    hosts = host_reputation(voted.select("host", "bad"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.join(hosts, "host").withColumn("rule", rule).select(
        "page_id", "host", "path", F.col("rule.pattern").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("bad_at_least") > limit, "block").otherwise("allow")).alias("verdict"),
        "n_outcomes", "bad_at_least")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page; labelled documents give the outcomes.

    The number in a page's path names the document it shows.  Of low quality or
    toxic, by any of its labels, counts as bad.
    """
    pages = read(spark, root, "pages").select("page_id", "url")
    labels = read(spark, root, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    shown = pages.select("page_id", F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1).try_cast("long").alias("doc_id"))
    outcomes = shown.join(labels, "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad"))
    return filter_urls(pages, outcomes, PAGE_RULES)
