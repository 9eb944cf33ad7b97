"""Filter pages by address: fixed rules first, then the reputation of the host.

A host's reputation is its posterior rate of bad pages.  Hosts with few judged
pages say little on their own, so each borrows from what it belongs to: the
rates of suffixes are shrunk towards the rate of all pages, those of registered
domains towards their suffix, and those of hosts towards their domain.  How
strongly, the data say: at each level the beta prior's strength is the one under
which the counts scatter as much as they do (moments of the beta-binomial).  A
host is blocked when even the lower posterior bound of its rate is too high.

A page without markup or text is not judged; a host without judged pages has
its domain's rate.  A null address, or one without ``://``, has an empty host and
path, which share one reputation.  Repeated pages count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.session import stored
from geoweave.sources.tables import read_table

#: (verdict, host, path): holds for the host and its subdomains, and paths that start so.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

#: Suffixes of two labels under which domains are registered; others have one label.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "org.uk")

#: A page is bad if at least this share of its characters are # $ % or *.
NOISE = 0.02

#: Blocked are hosts whose rate of bad pages lies above MOST_BAD with this many
#: standard deviations of certainty (one-sided 95 %).
MOST_BAD, DEVIATIONS = 0.1, 1.645


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def is_noisy(html: Column) -> Column:
    """Whether a page is bad by its content; null for a page without any."""
    symbols = F.length(html) - F.length(F.translate(html, "#$%*", ""))
    return F.when(F.length(html) > 0, (symbols >= NOISE * F.length(html)).cast("int"))


def _suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _shrink(groups: DataFrame, rate: str) -> tuple[Column, Column]:
    """The posterior's two parameters for groups of (bad, judged) whose prior mean is column ``rate``."""
    p, n = F.col(rate), F.col("judged")
    spread = p * (1 - p)
    got = groups.agg(F.sum((F.col("bad") - n * p) ** 2 - n * spread).alias("over"),
                     F.sum(n * (n - 1) * spread).alias("most")).first()
    likeness = min(max((got["over"] or 0.0) / (got["most"] or 1.0), 1e-4), 0.9)
    strength = 1 / likeness - 1
    return strength * p + F.col("bad"), strength * (1 - p) + n - F.col("bad")


def reputations(pages: DataFrame, host: str, bad: str) -> DataFrame:
    """(host, judged, bad_rate, bad_rate_low): posterior mean and lower bound per host.

    ``bad`` is 1 or 0, or null for a page that nobody judged.
    """
    hosts = stored(pages.groupBy(F.col(host).alias("host")).agg(
        F.coalesce(F.sum(bad), F.lit(0)).cast("double").alias("bad"), F.count(bad).cast("double").alias("judged"))
        .select("*", _domain_of(F.col("host")).alias("domain"), _suffix_of(F.col("host")).alias("suffix")), "hosts")
    everything = hosts.agg(F.sum("bad").alias("bad"), F.sum("judged").alias("judged")).first()
    overall = ((everything["bad"] or 0.0) + 0.5) / ((everything["judged"] or 0.0) + 1)
    counts = [F.sum("bad").alias("bad"), F.sum("judged").alias("judged")]

    suffixes = hosts.groupBy("suffix").agg(*counts).withColumn("all_rate", F.lit(overall))
    a, b = _shrink(suffixes, "all_rate")
    suffixes = suffixes.select("suffix", (a / (a + b)).alias("suffix_rate"))

    domains = hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes, "suffix")
    a, b = _shrink(domains, "suffix_rate")
    domains = domains.select("domain", (a / (a + b)).alias("domain_rate"))

    hosts = hosts.join(domains, "domain")
    a, b = _shrink(hosts, "domain_rate")
    # The log odds of a beta variable are close to normal.
    low = F.log(a / b) - DEVIATIONS * F.sqrt(1 / a + 1 / b)
    return hosts.select("host", "judged", (a / (a + b)).alias("bad_rate"), (1 / (1 + F.exp(-low))).alias("bad_rate_low"))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1], r[2]))
    cases = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in longest_first]
    values = [F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")) for verdict, h, p in longest_first]
    if not cases:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda chain, case: chain.when(*case), zip(cases[1:], values[1:]), F.when(cases[0], values[0]))


def judge(pages: DataFrame, *, url: str = "url", html: str = "html", keep: Sequence[str] = (),
          rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Each page's host, path, rule and verdict, with its host's rate of bad pages and the rate's lower bound."""
    kept = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("kept")
    located = pages.select(kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                           is_noisy(F.col(html)).alias("bad"))
    known = reputations(located, "host", "bad")
    out = located.drop("bad").join(known, "host").withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bad_rate_low") > MOST_BAD, "block").otherwise("allow")
    return out.select(*[F.col("kept")[c].alias(c) for c in keep], "host", "path", F.col("fit.rule").alias("rule"),
                      F.coalesce("fit.verdict", own).alias("verdict"), "bad_rate", "bad_rate_low")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: the rule that fits its address and whether to allow or block it."""
    return judge(read_table(spark, base, "pages"), keep=["page_id"])
