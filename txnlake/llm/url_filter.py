"""Decide for every page URL whether to keep it: by rule where one fits, else by its host's reputation.

A host's reputation is the share of its pages known to be bad.  Most hosts have few known pages, so the
share is shrunk: a beta-binomial model gives each public suffix a prior from all pages, each registered
domain one from its suffix, and each host one from its domain.  How strongly each level pulls is itself
estimated from the data (empirical Bayes).  A host is blocked only if its share is above the limit with
some certainty, that is, if the lower bound of its posterior is.

Everything here is DataFrame functions; counts are combined before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, without

# (verdict, host, path): fits the host, its subdomains, and paths that start with the rule's.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
BAD_SHARE = 0.5  # hosts above this share of bad pages are blocked
CERTAINTY = 1.645  # standard deviations between the posterior mean and its bound: 95 % one-sided
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _first_fit(rules: Sequence[tuple[str, str, str]], host: Column, path: Column, give) -> Column:
    """``give(rule)`` of the longest rule that fits, else NULL."""
    fits = [
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.lit(give((verdict, name, start))))
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _levels(host: Column) -> list[Column]:
    """Host, registered domain (its last two labels) and suffix (its last label)."""
    return [host.alias("host"), F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix")]


def _strength(groups: DataFrame) -> DataFrame:
    """Add ``strength``, the number of pages the prior of a level is worth.

    ``groups`` has ``n`` and ``bad`` for each group and ``mean`` for the level above.  If groups did not
    differ, the spread of their shares would be that of coin tosses; the excess is the correlation
    within a group, and strength = 1 / correlation - 1."""
    spread = F.col("mean") * (1 - F.col("mean"))
    excess = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2) - spread)
    pairs = F.sum((F.col("n") - 1) * spread)
    correlation = F.when(pairs > 0, excess / pairs).otherwise(0.5)
    one = groups.agg(F.least(F.greatest(correlation, F.lit(1e-4)), F.lit(0.9)).alias("_rho")).withColumn("_one", F.lit(1))
    joined = groups.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")  # one row
    return joined.withColumn("strength", 1 / F.coalesce("_rho", F.lit(0.5)) - 1).drop("_rho")


def reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host.

    ``outcomes`` has one row for each known page, with ``url`` and ``bad`` (boolean; NULL rows are ignored).
    Returns ``host``, ``n``, ``share`` (posterior mean) and ``least_share`` (its lower bound).  URLs without a host share
    the host named by the empty text.  No outcomes: no rows."""
    known = outcomes.where("bad IS NOT NULL").select(*_levels(host_of(F.col("url"))), F.col("bad").cast("int").alias("bad"))
    hosts = save_table(
        known.groupBy("suffix", "domain", "host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad")), "url-hosts"
    )
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*counts)
    suffixes = hosts.groupBy("suffix").agg(*counts)
    everything = hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean")).withColumn("_one", F.lit(1))

    def shrunk(groups: DataFrame) -> DataFrame:
        pulled = _strength(groups)
        share = (F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
        return pulled.withColumn("share", share)

    top = shrunk(suffixes.withColumn("_one", F.lit(1)).join(F.broadcast(everything), "_one").drop("_one"))
    middle = shrunk(domains.join(top.select("suffix", F.col("share").alias("mean")), "suffix"))
    lowest = shrunk(hosts.join(middle.select("suffix", "domain", F.col("share").alias("mean")), ["suffix", "domain"]))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return lowest.select("host", "n", "share", (F.col("share") - CERTAINTY * deviation).alias("least_share"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, outcomes: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, like ``net/``, else NULL), ``verdict``
    (``allow`` or ``block``) and ``least_share``, the bound that decides where no rule fits.

    ``outcomes`` (``url``, ``bad``) are pages whose quality is known.  Without them, the rules speak for the
    hosts: a page is bad if a rule blocks it.  Hosts without known pages are allowed.  NULL URLs have an
    empty host and path.  Every row is judged; columns with these names are replaced."""
    plain = without(pages, "host", "path", "rule", "verdict", "least_share", "_rule_verdict")
    host, path = F.col("host"), F.col("path")
    marked = plain.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumns(
        {
            "rule": _first_fit(rules, host, path, lambda r: r[1] + r[2]),
            "_rule_verdict": _first_fit(rules, host, path, lambda r: r[0]),
        }
    )
    if outcomes is None:
        outcomes = marked.select("url", (F.coalesce("_rule_verdict", F.lit("")) == "block").alias("bad"))
    known = reputation(outcomes).select(F.col("host").alias("_host"), "least_share")
    joined = marked.join(known, F.col("host") == F.col("_host"), "left")
    by_share = F.when(F.col("least_share") > BAD_SHARE, "block").otherwise("allow")
    return joined.withColumn("verdict", F.coalesce("_rule_verdict", by_share)).select(
        *[F.col(f"`{c}`") for c in plain.columns], "host", "path", "rule", "verdict", "least_share"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    judged = judge(read_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "least_share")
