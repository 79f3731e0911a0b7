"""Allow or block URLs using explicit rules, falling back to host reputation.

Uses only built-in Spark functions.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from fieldgauge.functions.text import ascii_lower
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages: minimum, maximum, and default if it can't be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_USUAL_PRIOR = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host whose bad page rate exceeds ``max_bad_rate`` at the given ``confidence``.

    ``public_suffixes`` uses Public Suffix List syntax: ``org.uk``, ``*.ck`` or ``!www.ck``.
    It defaults to the bundled copy of the full list, including private domains.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] | None = None


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Allow or block each ``page_id`` and ``url``; ``outcomes`` has ``url`` and a ``bad`` label.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows, up to ``?`` or ``#``. The longest matching rule applies, with ties going to
    the first listed. If no rule matches, the verdict is based on the lower bound of the host's
    posterior bad rate (see ``host_reputation``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and
    ``bad_rate_bound`` for every row, including null and duplicate IDs. URLs that are null or lack
    ``://`` get an empty host and path and are treated as a single host. Other columns are ignored.
    """
    reputation = stage_with_cleanup(
        pages.sparkSession,
        "reputation",
        lambda: host_reputation(pages, outcomes, policy),
    )
    sites = SaltedGroupTable(
        reputation.withColumnRenamed("urls", "members"), ["site"], "sites"
    )
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(
        *rule_matches, array(lit(None), lit(None)).cast("array<string>")
    )
    reputation_verdict = when(col("bad_rate_bound") > policy.max_bad_rate, "block")
    parsed = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    salt_key = struct("page_id", "path")
    scored = sites.join(
        parsed.withColumn("site", _site(host)), spread_by=salt_key, how="left"
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        best_match[0].alias("rule"),
        coalesce(best_match[1], reputation_verdict, lit("allow")).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def host_reputation(
    pages: DataFrame, outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Return the ``urls`` count, posterior ``bad_rate`` and lower ``bad_rate_bound`` per ``site``.

    A site is a host without its userinfo, port and trailing dot. Bad page counts follow a
    hierarchical beta-binomial model: a site's prior is centred on its registered domain's
    posterior, the domain's on its public suffix's, and the suffix's on the global rate. Sites with
    few or no labels therefore shrink towards related sites. The bound is a normal approximation
    that includes the uncertainty in the prior mean. Each outcome row with a non-null ``bad``
    counts once.
    """
    urls = outcomes.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    sites = urls.groupBy(_site(_host()).alias("site")).agg(
        expr("count(*) AS urls"),
        expr("double(count(bad)) AS labelled"),
        expr("double(count_if(bad)) AS bad"),
    )
    suffixes = policy.public_suffixes
    hierarchy = _domain_hierarchy(
        _load_public_suffixes() if suffixes is None else suffixes
    )
    sites = stage(
        sites.select("*", lit("").alias("web"), inline(array(hierarchy))), "sites"
    )

    labelled, bad = col("labelled"), col("bad")
    # The member count is a group's number of sites, an upper bound on its number of children.
    totals = [
        *(F.sum(name).alias(name) for name in ("urls", "labelled", "bad")),
        member_count(),
    ]
    global_mean = (bad + 1) / (labelled + 2)
    global_var = global_mean * (1 - global_mean) / (labelled + 3)
    posteriors = (
        sites.groupBy("web")
        .agg(*totals)
        .withColumns({"mean": global_mean, "variance": global_var})
    )
    for parent, level in zip(("web", *_LEVELS), _LEVELS):
        groups = stage(sites.groupBy(parent, level).agg(*totals), level)
        strength = _prior_strength(groups, parent)
        priors = posteriors.selectExpr(
            parent, "mean AS prior", "variance AS prior_variance", "members"
        )
        mean = (bad + strength * col("prior")) / (labelled + strength)
        propagated_var = (strength / (labelled + strength)) ** 2 * col("prior_variance")
        variance = mean * (1 - mean) / (labelled + strength + 1) + propagated_var
        posteriors = SaltedGroupTable(priors, [parent], "priors").join(
            groups, spread_by=level
        )
        posteriors = posteriors.withColumns({"mean": mean, "variance": variance})

    margin = NormalDist().inv_cdf(policy.confidence) * sqrt("variance")
    lower_bound = greatest(col("mean") - margin, lit(0.0))
    rates = (col("mean").alias("bad_rate"), lower_bound.alias("bad_rate_bound"))
    return posteriors.select("site", "urls", *rates)


def _prior_strength(groups: DataFrame, parent: str) -> float:
    """Estimate the beta prior's strength, in pages, from overdispersion among sibling groups.

    Uses the method of moments: Pearson's chi-squared statistic among siblings exceeds its degrees
    of freedom in proportion to the intraclass correlation, which is 1 / (strength + 1).
    """
    parent_stats = (
        groups.filter("labelled > 0")
        .groupBy(parent)
        .agg(
            expr("sum(labelled) AS n"),
            expr("sum(bad) / sum(labelled) AS rate"),
            expr("sum(bad * bad / labelled) AS squares"),
            expr("sum(labelled * labelled) AS sizes"),
            expr("count(*) - 1 AS freedom"),
        )
        .filter("freedom > 0 AND rate > 0 AND rate < 1")
    )
    excess, max_excess = parent_stats.selectExpr(
        "sum((squares - n * rate * rate) / (rate * (1 - rate)) * (n - 1) / n - freedom)",
        "sum(n - sizes / n - freedom)",
    ).first()
    if not max_excess:
        return _USUAL_PRIOR
    strength = max_excess / excess - 1 if excess > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _host() -> Column:
    return ascii_lower(_url_part(1))


def _site(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _load_public_suffixes() -> list[str]:
    content = (
        files("fieldgauge.llm").joinpath("public_suffix_list.dat").read_text("utf-8")
    )
    return re.findall(r"^(?!//)\S+", content, re.MULTILINE)


def _punycode(name: str) -> str:
    return ".".join(
        label if label.isascii() else "xn--" + label.encode("punycode").decode()
        for label in name.split(".")
    )


def _domain_hierarchy(public_suffixes: Sequence[str]) -> Column:
    """Extract the public ``suffix`` and registered ``domain`` from ``site``.

    Exception rules take precedence, then the longest matching rule. If none matches, the suffix is
    the last label. An IP address is treated as its own domain.
    """
    site = col("site")

    def to_struct(suffix: Column, domain: Column) -> Column:
        return struct(suffix.alias("suffix"), domain.alias("domain"))

    def last_labels(depth: int) -> Column:
        return substring_index(site, ".", -depth)

    def has_suffix(names: set[str], depth: int) -> Column:
        # Build a SQL string, since ``isin`` would make a JVM call for each of thousands of names.
        escaped = (re.sub(r"['\\]", r"\\\g<0>", name) for name in sorted(names))
        in_list = ", ".join(f"'{name}'" for name in escaped)
        return expr(f"substring_index(site, '.', {-depth}) IN ({in_list})")

    exact = defaultdict(set)
    wildcards = defaultdict(set)
    exceptions = defaultdict(set)
    for rule in public_suffixes:
        rules_by_depth = {"*": wildcards, "!": exceptions}.get(rule[:1], exact)
        name = rule.removeprefix("*.").removeprefix("!")
        rules_by_depth[rule.count(".") + 1] |= {name, _punycode(name)}

    result = when(site.rlike(r"^([\d.]+|\[.*\])$"), to_struct(lit(""), site))
    for depth, names in sorted(exceptions.items(), reverse=True):
        result = result.when(
            has_suffix(names, depth),
            to_struct(last_labels(depth - 1), last_labels(depth)),
        )
    for depth in sorted({*exact, *wildcards} - {1}, reverse=True):
        matches = has_suffix(exact[depth], depth) if depth in exact else lit(False)
        if depth in wildcards:
            matches |= has_suffix(wildcards[depth], depth - 1) & (
                site != last_labels(depth - 1)
            )
        result = result.when(
            matches, to_struct(last_labels(depth), last_labels(depth + 1))
        )
    return result.otherwise(to_struct(last_labels(1), last_labels(2)))
