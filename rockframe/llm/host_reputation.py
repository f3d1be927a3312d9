"""Filter web pages by what is known of their hosts.

Pages with a known outcome give each host a share of bad pages. A host with few
of them says little, so its share is drawn towards that of its registered domain,
which is drawn towards that of its public suffix. How strongly follows from how
much the shares vary at that level. A host is blocked if its share of bad pages
is high even at the lower bound of what the outcomes leave possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

#: Verdict, host and beginning of the path; a rule holds for subdomains too.
Rule = tuple[str, str, str]
#: Standard errors between a host's estimated share and its bound: 95 % lie above.
BOUND = 1.645
#: Second-level names that belong to the suffix when a country code follows, as in co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


def with_host(pages: DataFrame) -> DataFrame:
    """``page_id, url`` with ``host`` (A-Z lower-cased) and ``path``, empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(part("://([^/?#]*)"), upper, upper.lower())).withColumn("path", part("://[^/?#]*([^?#]*)"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], most_bad: float = 0.5) -> DataFrame:
    """Allow or block each page by the longest rule that fits it, else by its host.

    ``pages`` needs ``page_id``, ``url`` and ``bad``, the outcome of a page where
    it is known (true or false, else null); other columns are ignored. Returns a
    row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of
    the rule that decided, or null), ``bad_bound`` (lower bound of the host's
    share of bad pages) and ``verdict``. Without any known outcome all pages that
    no rule blocks are allowed.
    """
    pages = with_host(pages.select("page_id", "url", F.col("bad").cast("boolean")))
    fitting = [F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
                      F.struct(F.lit(f"{host}{path}").alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    hosts = host_bounds(pages)
    return (pages.withColumn("by", F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))).join(hosts, "host", "left")
            .select("page_id", "host", "path", "by.rule", "bad_bound",
                    F.coalesce("by.verdict", F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")).alias("verdict")))


def host_bounds(pages: DataFrame) -> DataFrame:
    """Lower bound of the share of bad pages for each ``host``; hosts without known outcomes get their domain's."""
    numeric = F.col("host").rlike(r"^[\d.]+(:\d+)?$")
    level = F.when(numeric, F.col("host"))
    hosts = (pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("y"))
             .withColumn("domain", F.coalesce(level, F.nullif(F.regexp_extract("host", rf"([^.]+\.{_SUFFIX})", 1), F.lit("")), F.col("host")))
             .withColumn("suffix", F.coalesce(level, F.regexp_extract("host", f"({_SUFFIX})", 1))))
    summed = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    prior = summed().select(F.try_divide("y", "n").alias("prior"))
    suffixes = _shrunk(summed("suffix").join(F.broadcast(prior)))
    domains = _shrunk(summed("suffix", "domain").join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("domain", "suffix", F.col("share").alias("prior")), ["domain", "suffix"]))
    good = F.col("weight") - F.col("share") * F.col("weight")
    bad = F.col("share") * F.col("weight")
    # the beta posterior's log odds are near normal
    odds = F.log(bad / good) - BOUND * F.sqrt(1 / bad + 1 / good)
    return hosts.select("host", F.when(bad <= 0, 0.0).when(good <= 0, 1.0).otherwise(1 / (1 + F.exp(-odds))).alias("bad_bound"))


def _shrunk(level: DataFrame) -> DataFrame:
    """Posterior ``share`` and ``weight`` of beta-binomial counts ``y`` of ``n`` around ``prior``.

    The prior's weight comes from the method of moments: the more the observed
    shares vary beyond chance, the less the prior counts.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.when(F.col("n") > 0, F.col("n") * (F.col("y") / F.greatest("n", F.lit(1)) - F.col("prior")) ** 2 - chance))
    alike = F.try_divide(excess, F.sum(F.when(F.col("n") > 1, (F.col("n") - 1) * chance)))
    strength = level.agg(F.least(F.greatest(F.coalesce(alike, F.lit(0.5)), F.lit(1e-3)), F.lit(0.99)).alias("alike"))
    strength = strength.select((1 / F.col("alike") - 1).alias("m"))
    return (level.join(F.broadcast(strength)).withColumn("weight", F.col("n") + F.col("m"))
            .withColumn("share", (F.col("y") + F.col("m") * F.col("prior")) / F.col("weight")).drop("m", "prior"))


#: Words in a host name or path that mark advertising, gambling, pill and adult pages.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")


def looks_bad(url: str, html: str) -> Column:
    """Outcome of a page from its own content; null if there is neither url nor page.

    Bad are pages with a spam word in the address, and pages with a character of
    ``#*$%&|<>`` for every third word of visible text. A script or style that is
    not closed runs to the end of the page.
    """
    spam = F.col(url).rlike(r"(?i)\b(" + "|".join(SPAM_WORDS) + r")\b")
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)", " "), r"<[^<>]*>|&#?\w+;", " ")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return reduce(lambda a, b: F.coalesce(a | b, a, b), (spam, 3 * symbols > F.regexp_count(text, F.lit(r"\S+"))))
