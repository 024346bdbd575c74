"""Tests for URL parsing, rule matching and host reputation scoring. All hosts and labels are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.url_filter import Rule, filter_urls, parse_public_suffixes
from closebook.session import create_local_df
from tests.builders import values
from tests.llm.rows import (
    sort_rows,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.plans import explain_plan


def create_urls_df(spark, urls):
    return create_local_df(spark, zip(urls), {"url": "string"})


def outcomes(spark, counts: dict[str, tuple[int, int]], extra_rows=()):
    """Build a DataFrame of labeled URLs from ``(bad, total)`` page counts per host."""
    rows = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return create_local_df(
        spark, [*rows, *extra_rows], {"url": "string", "bad": "boolean"}
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        *2 * [("x\n://net/fr/\n1#/", "net", "/fr/\n1", "net/fr/", "block")],
        ("http://Me@É.net:80/es/", "me@É.net:80", "/es/", None, "allow"),
        (
            "http://x.net/es/" + "a" * 300_000,
            "x.net",
            "/es/" + "a" * 300_000,
            "net/es/",
            "block",
        ),
        ("file:///es/", "", "/es/", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "x.net/es/")),
    ]
    input_df = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in cases]),
        "host",
        "rule",
        "verdict",
        "mean",
    )
    result_df = filter_urls(input_df, outcomes(spark, {}), queries.URL_RULES)
    assert values(result_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        cases
    )
    assert preserves_conflicting_columns(result_df)


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "org", "/ab"),
        Rule("allow", "x.org", "/"),
        Rule("allow", "io", ""),
        Rule("block", "io", ""),
    ]
    result_df = filter_urls(
        create_urls_df(spark, ["http://x.org/ab", "http://y.io"]),
        outcomes(spark, {}),
        rules,
    )
    assert values(result_df, "rule", "verdict") == [
        ("io", "block"),
        ("x.org/", "allow"),
    ]


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    counts = {f"{sub}.fine{n}.co.uk": (1, 20) for n in range(8) for sub in "ab"}
    counts |= {f"{sub}.spam.co.uk": (19, 20) for sub in "abcdef"}
    counts |= {
        "honest.spam.co.uk": (1, 80),
        "hacked.fine0.co.uk": (78, 80),
        "unlucky.fine1.co.uk": (1, 1),
    }
    ignored_rows = [
        *50 * [("http://unlucky.fine1.co.uk/0", True)],
        (None, True),
        ("http://a.fine2.co.uk/x", None),
    ]
    verdicts = {
        "a.spam.co.uk": "block",
        "me@A.spam.co.uk.:8080": "block",
        "hacked.fine0.co.uk": "block",
        "honest.spam.co.uk": "allow",
        "unlucky.fine1.co.uk": "allow",
        "b.spam.co.uk": "allow",
        "stranger.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    urls = [
        f"http://{host}/" for host in (*verdicts, "new.spam.co.uk", "new.fine3.co.uk")
    ]
    result_df = filter_urls(
        create_urls_df(spark, urls),
        outcomes(spark, counts, ignored_rows),
        [Rule("allow", "b.spam.co.uk", "/")],
    )
    rows = {row.url[7:-1]: row for row in result_df.collect()}
    assert {host: rows[host].verdict for host in verdicts} == verdicts
    assert (
        rows["new.fine3.co.uk"].bad_share
        < rows["stranger.co.uk"].bad_share
        < rows["new.spam.co.uk"].bad_share
    )


def test_posterior_matches_manual_calculation(spark):
    # Dispersion cannot be estimated from one host, so all three levels widen the uniform prior by the default of 0.1.
    prior_strength = 1 / (1 - 0.9**3 * 2 / 3) - 1
    mean = (prior_strength / 2 + 9) / (prior_strength + 10)
    lower_bound = mean - 1.645 * (mean * (1 - mean) / (prior_strength + 11)) ** 0.5
    result_df = filter_urls(
        create_urls_df(spark, ["http://a.b.org/"]),
        outcomes(spark, {"a.b.org": (9, 10)}),
    )
    assert values(result_df, "bad_share", "bad_share_floor", "verdict") == [
        pytest.approx((mean, lower_bound, "block"))
    ]


def reference_dispersion(groups: dict[tuple, np.ndarray]) -> float:
    excess_variance = weight = 0
    for parent in {key[:-1] for key in groups}:
        bad, n = np.array(
            [counts for key, counts in groups.items() if key[:-1] == parent]
        ).T
        if degrees_of_freedom := len(n) - 1:
            pooled_rate = bad.sum() / n.sum()
            variance = pooled_rate * (1 - pooled_rate) * n.sum() / (n.sum() - 1)
            excess_variance += (
                n * (bad / n - pooled_rate) ** 2
            ).sum() - variance * degrees_of_freedom
            weight += variance * (n.sum() - (n**2).sum() / n.sum() - degrees_of_freedom)
    return np.clip(excess_variance / weight, 0.002, 0.5)


def reference_bad_rate(counts: dict[str, tuple[int, int]], host: str) -> float:
    groups = {
        tuple(name.split(".")[::-1]): np.array(counts[name], float) for name in counts
    }
    host_key = tuple(host.split(".")[::-1])
    levels = []
    child_counts = np.zeros(2)
    for depth in (3, 2, 1):
        dispersion = reference_dispersion(groups)
        levels.insert(0, (dispersion, groups.get(host_key[:depth], 0) - child_counts))
        weighted = {
            key: group_counts / (1 + (group_counts[1] - 1) * dispersion)
            for key, group_counts in groups.items()
        }
        groups = {
            key[:-1]: sum(
                weighted[other] for other in weighted if other[:-1] == key[:-1]
            )
            for key in weighted
        }
        child_counts = weighted.get(host_key[:depth], np.zeros(2))
    posterior = groups[()] - child_counts + (1, 2)
    for dispersion, evidence in levels:
        posterior = (
            posterior
            / posterior[1]
            * (1 / (dispersion + (1 - dispersion) / (posterior[1] + 1)) - 1)
            + evidence
        )
    return posterior[0] / posterior[1]


def test_posteriors_match_python_reference(spark):
    rng = Random(4)
    hosts = [
        f"{a}.d{b}.{c}" for a in "xyz" for b in range(6) for c in ("org", "biz", "de")
    ]
    rates = {host[2:]: rng.random() for host in hosts}
    sizes = {host: rng.randint(1, 30) for host in rng.sample(hosts, 35)}
    counts = {
        host: (sum(rng.random() < rates[host[2:]] for _ in range(n)), n)
        for host, n in sizes.items()
    }
    query_hosts = sorted([*hosts, "x.new.org", "x.new.fr"])
    result_df = filter_urls(
        create_urls_df(spark, [f"http://{host}/" for host in query_hosts]),
        outcomes(spark, counts),
    )
    assert values(result_df, "host", "bad_share") == [
        (h, pytest.approx(reference_bad_rate(counts, h))) for h in query_hosts
    ]


def test_spam_domain_does_not_block_other_domains_under_same_public_suffix(spark):
    suffixes = parse_public_suffixes(
        "// A list made up for the test.\n\norg\ncom.au\ncom.sg\n*.ck\n!www.ck\n"
    )
    counts = {f"site{n}.org": (19 if n < 2 else 1, 20) for n in range(10)}
    spam_domains = ("spam.com.au", "spam.com.sg", "spam.co.ck", "www.ck")
    counts |= {
        f"{sub}.{domain}": (195, 200) for sub in "abcd" for domain in spam_domains
    }
    verdicts = {f"new.{domain}": "block" for domain in spam_domains}
    verdicts |= {
        f"school.{suffix}": "allow" for suffix in ("com.au", "com.sg", "co.ck")
    }
    result_df = filter_urls(
        create_urls_df(spark, map("http://{}/".format, verdicts)),
        outcomes(spark, counts),
        suffixes=suffixes,
    )
    assert dict(values(result_df, "host", "verdict")) == verdicts


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            create_urls_df(spark, []), outcomes(spark, {"a.org": (1, 1)})
        ).collect()
        == []
    )


def test_query_scores_every_page_from_labels_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", explain_plan(result_df)
    )
    rows = result_df.collect()
    assert sorted(row.page_id for row in rows) == values(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id"
    )
    assert len({row.bad_share for row in rows}) > 5 and all(
        0 <= row.bad_share_floor < row.bad_share for row in rows
    )


def reference_rule_match(url: str | None) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_query_matches_brute_force_rule_matching(spark, small_dir):
    urls = values(spark.read.parquet(f"{small_dir}/pages.parquet"), "page_id", "url")
    columns = "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    assert values(queries.url_verdicts(spark, small_dir), *columns) == [
        (n, *reference_rule_match(url)) for n, url in urls
    ]
