"""URL filters: explicit rules first, then an empirical-Bayes reputation of the host. Built-in functions only.

A host's share of bad pages is taken to be a beta draw around that of its registered domain, the domain's around that of
its suffix, and the suffix's around the overall share. How widely each level scatters is estimated from all labelled
pages by the method of moments, from the hosts upwards. The pages of one group resemble each other, so for its parent
they count only as the fewer independent pages that they are worth, and one large domain cannot speak for its suffix.

Beliefs are then passed down from suffix to domain to host, each level adding the labels that the next does not have, so
every label counts once. A host with few labels borrows from its relatives, and one with many speaks for itself. It is
blocked when even the lower bound of its posterior is too high.

Labels are counted per host before anything is joined, and pages meet the reputations in one join that can be split.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import groupby
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import ascii_lower, left_join_null_safe, with_derived_columns
from closebook.operators.relational import lookup_join
from closebook.session import stage_as_parquet, apply_performance_defaults

# Widely used public suffixes of more than one label, for want of a full list (see ``public_suffixes``).
COMMON_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "ne.jp",
    "co.kr",
    "or.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)

_HIERARCHY_LEVELS = ("suffix", "domain", "site")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The scatter is the correlation between two pages of one group: its value if the labels cannot tell, and its range.
_DEFAULT_SCATTER = 0.1
_MIN_SCATTER = 0.002
_MAX_SCATTER = 0.5


class Rule(NamedTuple):
    """Decides the URLs of ``host`` and all its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def parse_public_suffixes(listing: str) -> frozenset[str]:
    """The rules in the text of a Public Suffix List, with its wildcards (``*.ck``) and exceptions (``!www.ck``)."""
    lines = (line.split() for line in listing.splitlines())
    return frozenset(
        words[0] for words in lines if words and not words[0].startswith("//")
    )


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    deviations: float = 1.645,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Adds to every row the ``host`` and ``path`` of its ``url``, its reputation, its ``rule`` and its ``verdict``.

    The longest fitting rule decides; ties go to the longer host, then to ``block``. Without one, ``rule`` is null and
    the page is blocked if ``bad_share_floor`` (see :func:`site_reputations`) exceeds ``max_bad_share``. A null or
    hostless URL is judged like a host without labels. Every row comes back, repeated ones too, so an empty table
    stays empty. Input columns named like the new ones are replaced.
    """
    apply_performance_defaults(pages.sparkSession)
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    site = _normalize_host(F.col("host"))
    reputations = compute_site_reputations(
        parsed.select(site.alias("site")).distinct(), outcomes, deviations, suffixes
    )
    by_reputation = F.when(F.col("bad_share_floor") > max_bad_share, "block").otherwise(
        "allow"
    )
    return with_derived_columns(
        left_join_null_safe(parsed, site, reputations, "site"),
        _longest_matching_rule(rules),
        lambda fit: {
            "rule": fit["rule"],
            "verdict": F.coalesce(fit["verdict"], by_reputation),
        },
    )


def compute_site_reputations(
    sites: DataFrame, outcomes: DataFrame, deviations: float, suffixes: Collection[str]
) -> DataFrame:
    """For each ``site``, the posterior mean ``bad_share`` and ``bad_share_floor``, that many ``deviations`` below it.

    A site is a host without user, port and final dot. ``outcomes`` has ``url`` and the boolean ``bad``. A URL counts
    once, as bad if any of its rows says so; rows without a host or an outcome are ignored. With no outcomes at all the
    share is one half and the floor below that.
    """
    labelled = (
        outcomes.filter("bad IS NOT NULL").groupBy("url").agg(F.max("bad").alias("bad"))
    )
    by_site = labelled.groupBy(_normalize_host(url_host(F.col("url"))).alias("site"))
    counted = by_site.agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad")
    ).filter("site != ''")
    counts = stage_as_parquet(
        _with_suffix_and_domain(counted, suffixes), "site-outcomes"
    )

    beliefs = _with_suffix_and_domain(sites, suffixes)
    scatters = {}
    for depth, level in reversed(list(enumerate(_HIERARCHY_LEVELS))):
        parents = _HIERARCHY_LEVELS[:depth]
        groups = _sum_counts(counts, *parents, level)
        scatters[level] = _estimate_overdispersion(groups, parents)
        worth = {
            name: F.col(name) / (1 + (F.col("pages") - 1) * scatters[level])
            for name in ("pages", "bad")
        }
        names = [
            f"{level}_{name}" for name in ("pages", "bad", "pages_worth", "bad_worth")
        ]
        own = groups.select(level, "pages", "bad", *worth.values()).toDF(level, *names)
        beliefs, counts = lookup_join(beliefs, own, [level]).fillna(
            0, names
        ), groups.withColumns(worth)
    # The overall share starts from a uniform prior.
    pages, bad = (total or 0 for total in _sum_counts(counts).first())
    strength = pages - F.col("suffix_pages_worth") + 2
    beliefs = beliefs.withColumns(
        {"mean": (bad - F.col("suffix_bad_worth") + 1) / strength, "strength": strength}
    )
    for depth, level in enumerate(_HIERARCHY_LEVELS):
        pages = F.col(f"{level}_pages")
        bad = F.col(f"{level}_bad")
        for child in _HIERARCHY_LEVELS[depth + 1 : depth + 2]:
            pages = pages - F.col(f"{child}_pages_worth")
            bad = bad - F.col(f"{child}_bad_worth")
        beliefs = beliefs.withColumns(_beta_posterior(scatters[level], pages, bad))
    floor = F.greatest(
        F.col("mean") - deviations * F.expr("sqrt(mean * (1 - mean) / (strength + 1))"),
        F.lit(0.0),
    )
    return beliefs.select(
        "site", F.col("mean").alias("bad_share"), floor.alias("bad_share_floor")
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_suffix_and_domain(sites: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Adds each site's public ``suffix`` and registered ``domain``. An IP address is its own domain, with no suffix."""
    site = F.col("site")
    labels = F.lit(1)
    # Without a rule the suffix is the last label. Longer rules prevail, and an exception over all others.
    rules = sorted(
        (rule[0] == "!", rule.count(".") + 1, rule[0] == "*", rule.lstrip("!*."))
        for rule in suffixes
    )
    for (is_exception, length, is_wildcard), alike in groupby(
        rules, lambda rule: rule[:3]
    ):
        fits = F.substring_index(site, ".", is_wildcard - length).isin(
            [rule[3] for rule in alike]
        )
        labels = F.when(fits, length - is_exception).otherwise(labels)
    is_address = site.rlike(r"^(\[|[0-9.]+\z)")
    suffix, domain = (
        F.call_function("substring_index", site, F.lit("."), -labels - more)
        for more in (0, 1)
    )
    return sites.withColumns(
        {
            "suffix": F.when(~is_address, suffix),
            "domain": F.when(is_address, site).otherwise(domain),
        }
    )


def _sum_counts(counts: DataFrame, *group: str) -> DataFrame:
    return counts.groupBy(*group).agg(
        *(F.sum(name).cast("double").alias(name) for name in ("pages", "bad"))
    )


def _estimate_overdispersion(groups: DataFrame, parents: Sequence[str]) -> float:
    """How much more the groups differ within their parents than binomial chance explains."""
    families = groups.groupBy(*parents).agg(
        F.sum("pages").alias("n"),
        F.expr("sum(bad) / sum(pages) AS share"),
        F.expr("count(*) - 1 AS freedom"),
        F.expr("sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages) AS spread"),
        F.expr("sum(pages) - sum(pages * pages) / sum(pages) AS leverage"),
    )
    compared = families.filter("freedom > 0").withColumn(
        "variance", F.expr("share * (1 - share) * n / (n - 1)")
    )
    estimate = "try_divide(sum(spread - variance * freedom), round(sum(variance * (leverage - freedom)), 9))"
    scatter = compared.selectExpr(estimate).first()[0]
    return (
        _DEFAULT_SCATTER
        if scatter is None
        else min(max(round(scatter, 9), _MIN_SCATTER), _MAX_SCATTER)
    )


def _beta_posterior(scatter: float, pages: Column, bad: Column) -> dict[str, Column]:
    """A group's beta posterior. Its prior is the parent's posterior, widened by the scatter between such groups."""
    prior = 1 / (scatter + (1 - scatter) / (F.col("strength") + 1)) - 1
    return {
        "mean": (prior * F.col("mean") + bad) / (prior + pages),
        "strength": prior + pages,
    }


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def fit(rule: Rule) -> Column:
        host = F.col("host")
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            fits,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(unknown)}")
    in_order = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(fit, in_order), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
