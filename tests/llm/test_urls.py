"""Tests for URL rules, and for host reputation against an exact PageRank solution. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from kerbline.llm import urls
from kerbline.llm.queries import URL_RULES
from kerbline.session import create_small_dataframe
from tests.llm.texts import with_conflicting_columns, check_and_drop_conflicting_columns
from tests.support import collect_sorted_rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x=/es/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://example.com/en/#top": (
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://xwww.example.com/en/": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://a.com?next=http://b.net/es/": ("a.com", "", None, "allow"),
        "://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "ftp://a.net/ES/"
        + "x" * 100_000: ("a.net", "/ES/" + "x" * 100_000, None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        create_small_dataframe(spark, [(url,) for url in cases] * 2, "url string"),
        "host",
        "verdict",
        "trust",
    )
    empty_reputation = create_small_dataframe(
        spark, [], "host string, trust double, distrust double"
    )
    rows = check_and_drop_conflicting_columns(
        urls.classify_urls(pages, URL_RULES, empty_reputation)
    )
    assert len(rows) == 2 * len(cases)
    assert all(
        (row["host"], row["path"], row["rule"], row["verdict"]) == cases[row["url"]]
        for row in rows
    )


def test_builds_edges_from_external_links_and_parent_domains(spark):
    html = """<A class=x HREF='https://B.test/1'> <a href="//b.test?2"> <a href="/own"> <a href=http://www.a.test>
        <img src="http://c.test/i.png"> <a data-href="http://d.test"> <a href="mailto:x@e.test">"""
    pages = [
        ("http://www.a.test/", html),
        ("http://www.a.test/", html),
        (None, html),
        ("http://10.0.0.1/", None),
    ]
    edges = urls.build_host_edges(
        create_small_dataframe(spark, pages, "url string, html string")
    )
    domain_edges = [("a.test", "www.a.test", 0.25), ("www.a.test", "a.test", 0.25)]
    assert collect_sorted_rows(edges) == [*domain_edges, ("www.a.test", "b.test", 1)]


def test_reputation_solves_both_pagerank_equations(spark):
    rng = np.random.default_rng(0)
    weights = rng.choice([0, 0, 0, 0, 0.25, 1], (12, 12))
    edges = [
        (str(src), str(dst), float(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges += [(None, "1", 1.0), ("1", "2", None)]
    seeds = [
        ("0", True),
        ("0", True),
        ("1", True),
        ("2", False),
        ("3", None),
        (None, False),
    ]
    reputation = urls.compute_host_reputation(
        create_small_dataframe(
            spark, edges, "source string, target string, weight double"
        ),
        create_small_dataframe(spark, seeds, "host string, trusted boolean"),
        damping=0.4,
        tolerance=1e-4,
    )
    reputation = np.array(
        [row[1:] for row in sorted(reputation.collect(), key=lambda row: int(row.host))]
    )
    for scores, adjacency, seed_hosts in zip(
        reputation.T, (weights, weights.T), ([0, 1], [2])
    ):
        transition = (
            0.4 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        assert scores == pytest.approx(
            np.linalg.solve(np.eye(12) - transition.T, np.isin(range(12), seed_hosts)),
            abs=1e-3,
        )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_exceeds_distrust(
    spark,
):
    links = {
        "casino.test": ["victim.test"],
        "farm.test": ["casino.test"],
        "feeder.test": ["farm.test"],
        "news.test": ["casino.test"],
        "portal.com": ["news.test"],
        "victim.test": [],
        "occasino.test": [],
    }
    rows = [
        (
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in links[host]),
        )
        for host in links
    ]
    pages = create_small_dataframe(spark, rows, "url string, html string")
    reputation = urls.compute_host_reputation(
        urls.build_host_edges(pages),
        urls.build_host_seeds(pages, URL_RULES, ["casino"]),
    )
    blocked = (
        urls.classify_urls(pages, URL_RULES, reputation)
        .filter("verdict = 'block'")
        .select("host")
    )
    assert collect_sorted_rows(blocked) == [
        ("casino.test",),
        ("farm.test",),
        ("feeder.test",),
    ]


def test_distrust_propagates_two_hops_despite_high_fan_out(spark):
    spokes = [f"spoke{i}.test" for i in range(1000)]
    links = [
        link
        for spoke in spokes
        for link in ((spoke, "casino.test", 1.0), ("farm.test", spoke, 1.0))
    ]
    reputation = urls.compute_host_reputation(
        create_small_dataframe(
            spark, links, "source string, target string, weight double"
        ),
        create_small_dataframe(
            spark, [("casino.test", False)], "host string, trusted boolean"
        ),
    )
    farm_row = urls.classify_urls(
        create_small_dataframe(spark, [("http://farm.test/",)], "url string"),
        URL_RULES,
        reputation,
    ).first()
    assert (farm_row.verdict, farm_row.distrust) == ("block", pytest.approx(0.85**2))
