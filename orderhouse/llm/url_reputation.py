"""URL filtering by explicit rules first and empirical-Bayes host reputation after.

Labelled outcomes of pages (good or bad) are counted by host, registered domain and
suffix.  The rate of good pages at each level is a beta-binomial: its prior is centred on
the level above, as strong as the hosts (domains, suffixes) of the data are alike, so a
host with few labels is judged by its domain and a domain with few by its suffix.  A host
is blocked where even the upper bound of its posterior rate stays below a threshold.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.frames import keep

# Public suffixes of two labels under which sites are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar",
                      "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")
Rule = tuple[str, str, str]  # host, path, verdict


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def readable(html: Column, words: int = 20, noisy_percent: int = 10) -> Column:
    """Whether a page holds text: at least so many words, and few of them with the same sign
    three times in a row, as in ``word***``.  Null for a page without html."""
    hidden = r"(?s)<!--.*?-->|<(script|style|nav)\b.*?</\1\s*>|<[^>]*>"
    said = F.regexp_replace(html, hidden, " ")
    found = F.regexp_count(said, F.lit(r"\S+"))
    noisy = F.regexp_count(said, F.lit(r"(&\w+;|[^\w\s])\1\1"))
    return (found >= words) & (noisy * 100 <= found * noisy_percent)


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(
            path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    return F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def suffix(host: Column) -> Column:
    pair = F.substring_index(host, ".", -2)
    return F.when(pair.isin(*TWO_LABEL_SUFFIXES), pair).otherwise(F.substring_index(host, ".", -1))


def _shrunk(level: DataFrame, parents: DataFrame, key: str, parent: str) -> DataFrame:
    """Add ``rate`` and ``weight`` (prior plus data) to counts ``good`` of ``n`` by ``key``.

    The prior's strength comes from how much the rates of siblings differ beyond chance
    (method of moments over all rows of the level).
    """
    rows = level.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = rows.agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * chance)
        .alias("beyond"),
        F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("most")).first()
    alike = spread.beyond / spread.most if spread.most else 0.05
    strength = 1 / min(0.5, max(0.001, alike)) - 1
    weight = F.col("n") + strength
    return rows.select(key, parent, "n", "good", weight.alias("weight"),
                       ((F.col("good") + F.col("prior") * strength) / weight).alias("rate"))


def host_reputation(outcomes: DataFrame, confidence: float = 2.0) -> DataFrame:
    """Posterior rate of good pages for each host of ``outcomes`` (``host``, ``good``).

    ``good`` is true, false or null (a page without a label, which makes its host known).
    ``upper`` and ``lower`` lie ``confidence`` standard deviations from ``rate``.
    """
    hosts = keep(outcomes.groupBy("host")
                 .agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
                 .withColumns({"domain": registered_domain(F.col("host")),
                               "suffix": suffix(F.col("host")), "root": F.lit(0)}))
    totals = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    root = hosts.groupBy("root").agg(*totals).select(
        "root", ((F.col("good") + 1) / (F.col("n") + 2)).alias("rate"))
    suffixes = _shrunk(hosts.groupBy("suffix", "root").agg(*totals), root, "suffix", "root")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*totals), suffixes, "domain", "suffix")
    judged = _shrunk(hosts, domains, "host", "domain")
    width = confidence * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return judged.select("host", F.col("n").alias("labelled"), "rate",
                         F.greatest(F.lit(0.0), F.col("rate") - width).alias("lower"),
                         F.least(F.lit(1.0), F.col("rate") + width).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], outcomes: DataFrame | None = None,
               url: str = "url", least_good: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``rate`` and ``upper`` to every page.

    The longest rule that fits decides.  Where none does, the page is blocked if the upper
    bound of its host's rate of good pages is below ``least_good``, and allowed otherwise,
    as are hosts that nothing is known about.  Without ``outcomes``, the pages that rules
    decide are the labelled ones.  A url that is null or has no ``://`` has an empty host,
    judged like any other.  Columns of these names in ``pages`` are replaced.
    """
    added = ("host", "path", "rule", "verdict", "rate", "upper")
    given = [c for c in pages.columns if c not in added]
    judged = (pages.withColumns({"_url_host": url_host(F.col(url)), "path": url_path(F.col(url))})
              .withColumn("_url_rule", first_rule(F.col("_url_host"), F.col("path"), rules))
              .select(*given, "_url_host", "path", "_url_rule"))
    if outcomes is None:
        outcomes = judged.select(F.col("_url_host").alias("host"),
                                 (F.col("_url_rule.verdict") == "allow").alias("good"))
    known = host_reputation(outcomes).select("host", "rate", "upper")
    bad = F.coalesce(F.col("upper") < least_good, F.lit(False))
    return (judged.join(known, F.col("_url_host") == F.col("host"), "left")
            .select(*given, F.col("_url_host").alias("host"), "path",
                    F.col("_url_rule.rule").alias("rule"),
                    F.coalesce("_url_rule.verdict", F.when(bad, "block").otherwise("allow"))
                    .alias("verdict"), "rate", "upper"))
