"""URL filtering by allow/block rules, falling back to host trust and distrust propagated over the link graph."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    when,
)

from kerbline.llm.columns import (
    ascii_lower,
    empty_if_null,
    unique_column_name,
    with_result_columns,
)
from kerbline.llm.scratch import scratch
from kerbline.operators.joins import broadcast_if_small
from kerbline.workspace import stored

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(empty_if_null(url_col), _URL_PATTERN, 1))


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is none."""
    return regexp_extract(empty_if_null(url_col), _URL_PATTERN, 2)


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules take precedence on ties."""
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def build_host_edges(pages: DataFrame, domain_weight: float = 0.25) -> DataFrame:
    """Build the host graph's edges (``source``, ``target``, ``weight``) from each page's ``url`` and ``html``.

    Links are deduplicated across pages and have weight 1. A host and its domain (the last two labels of
    the hostname) are connected in both directions with ``domain_weight``. Self-loops are dropped.
    """
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages.select(
        url_host("url").alias("source"), explode(linked_hosts).alias("target")
    )
    links = links.select(
        "source", ascii_lower(col("target")).alias("target"), lit(1.0).alias("weight")
    )
    hosts = pages.select(url_host("url").alias("host"))
    domains = hosts.withColumn("domain", substring_index("host", ".", -2)).filter(
        col("host").rlike("[^0-9.]$")
    )
    domain_edges = domains.select(
        expr("stack(2, host, domain, domain, host)"), lit(float(domain_weight))
    )
    edges = links.union(domain_edges).filter(
        "source != '' AND source != target AND weight > 0"
    )
    return edges.groupBy("source", "target").agg(F.max("weight").alias("weight"))


def build_host_seeds(
    pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Build the seed set (``host``, ``trusted``) from the hosts in ``pages`` that match a keyword or rule.

    A host is untrusted if any dot- or hyphen-separated token of its name is in ``blocked_words``.
    Otherwise it takes the verdict of the rule matching its root path, if there is one.
    """
    hosts = pages.select(url_host("url").alias("host")).distinct()
    has_blocked_word = arrays_overlap(
        split("host", "[.-]"), lit(list(blocked_words)).cast("array<string>")
    )
    is_allowed = _longest_matching_rule(rules, col("host"), lit("/")).verdict == ALLOW
    return hosts.select(
        "host", when(has_blocked_word, False).otherwise(is_allowed).alias("trusted")
    ).dropna()


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` as two personalised PageRanks, with each seed initialised to 1.

    Trust propagates along ``edges`` from the trusted ``seeds``. Distrust propagates in reverse, from the
    untrusted seeds to the hosts that link to them. Each host forwards ``damping`` times its incoming score,
    split by edge weight, or less if its weights sum to under 1. Both scores are propagated in the same join
    until each one's total delta in an iteration falls below ``tolerance``. Unreached hosts are omitted.
    Rows with nulls are ignored, seeds are deduplicated, and the weights of duplicate edges are summed.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    with scratch(edges.sparkSession, "reputation") as materialise:
        edges = materialise(
            edges.select("source", "target", "weight").dropna().filter("weight > 0")
        )
        bidirectional_sql = "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
        transitions = edges.selectExpr(bidirectional_sql, "weight")
        weight_totals = materialise(
            transitions.groupBy("host", "trusted").agg(
                greatest(F.sum("weight"), lit(1.0)).alias("total")
            )
        )
        transitions = transitions.join(
            broadcast_if_small(weight_totals), ["host", "trusted"]
        )
        transitions = materialise(
            transitions.select(
                "host",
                "trusted",
                "next",
                (damping * col("weight") / col("total")).alias("share"),
            )
        )

        deltas = [
            materialise(
                seeds.select("host", "trusted")
                .dropna()
                .distinct()
                .withColumn("gain", lit(1.0))
            )
        ]
        # Check convergence on the sum, because small deltas fanned out by a hub can accumulate again at one host.
        not_converged = col("sum") >= tolerance
        while (
            not deltas[-1]
            .groupBy("trusted")
            .agg(F.sum("gain").alias("sum"))
            .filter(not_converged)
            .isEmpty()
        ):
            contributions = transitions.join(
                broadcast_if_small(deltas[-1]), ["host", "trusted"]
            )
            by_target = contributions.groupBy(col("next").alias("host"), "trusted")
            deltas.append(
                materialise(
                    by_target.agg(F.sum(col("gain") * col("share")).alias("gain"))
                )
            )
        deltas_by_host = reduce(DataFrame.union, deltas).groupBy("host")
        trust = expr("sum(IF(trusted, gain, 0))")
        distrust = expr("sum(IF(trusted, 0, gain))")
        return stored(
            deltas_by_host.agg(trust.alias("trust"), distrust.alias("distrust")),
            "reputation",
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    reputation: DataFrame,
    threshold: float = 0.1,
) -> DataFrame:
    """Classify each page's ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule sets the verdict. If no rule matches, a page is blocked when its host's distrust
    is at least ``threshold`` and exceeds its trust. A URL that is null or lacks ``://`` has an empty
    host and path and is allowed. All rows are preserved, including duplicates. Existing columns with
    the output names are overwritten.
    """
    parsed = with_result_columns(
        pages, {"host": url_host("url"), "path": url_path("url")}
    )
    reputation_col = unique_column_name(parsed, "reputation")
    reputation_lookup = broadcast_if_small(
        reputation.select(struct("host", "trust", "distrust").alias(reputation_col))
    )
    scored = parsed.join(
        reputation_lookup, col("host") == col(reputation_col).host, "left"
    )
    # Round so that floating-point summation order does not affect the comparison.
    trust, distrust = (
        F.round(coalesce(col(reputation_col)[field], lit(0.0)), 9)
        for field in ("trust", "distrust")
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    verdict = coalesce(
        rule.verdict,
        when((distrust >= threshold) & (distrust > trust), BLOCK).otherwise(ALLOW),
    )
    results = {
        "rule": rule["name"],
        "verdict": verdict,
        "trust": trust,
        "distrust": distrust,
    }
    return with_result_columns(scored, results).drop(reputation_col)
