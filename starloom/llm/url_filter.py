"""Classify URLs by explicit rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates from allowed hosts along links as personalised PageRank (Gyöngyi et al., TrustRank, 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj,
Anti-Trust Rank, 2006). This module uses only the DataFrame API; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup
from starloom.operators.stacking import union_all
from starloom.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_distrust: float = 0.25,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each (`page_id`, `url`, `html`) row.

    A page takes the verdict of its matching rule (see `apply_rules`). Each host's trust and distrust are
    seeded with the fractions of its pages that rules allow and block. A page with no matching rule is blocked
    if its host's distrust exceeds its trust by more than `max_distrust`. Hosts unreachable from any seed are
    therefore allowed, as are null or malformed URLs, whose host is empty. Null HTML has no links. Page IDs
    are passed through unchanged.
    """
    url = F.col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    with_rules = materialize(apply_rules(parsed_urls, rules))
    verdict_ratios = [
        (F.count_if(F.col("verdict") == verdict) / F.count("*"))
        for verdict in (ALLOW, BLOCK)
    ]
    seeds = (
        with_rules.groupBy("host")
        .agg(*verdict_ratios)
        .toDF("host", "trust", "distrust")
    )
    scored = join_lookup(
        with_rules,
        propagate_trust(extract_host_links(pages), seeds, damping, tolerance),
        ["host"],
        "left",
    )
    scored = scored.fillna(0.0, ["trust", "distrust"])
    reputation_verdict = F.when(
        F.col("distrust") - F.col("trust") > max_distrust, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", reputation_verdict))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the matching `rule` and `verdict` for each `host` and `path`, or nulls if no rule matches.

    Rules have `host`, `path` and `verdict` columns, and match by path prefix on their host and all its
    subdomains. The longest rule takes precedence, with ties going to a block rule. Rules containing a null
    are ignored. The rule table can be any size: it is joined to the suffixes of the distinct hosts, so each
    page is only checked against the rules for its own host.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    rule_name = F.concat("host", "path")
    host_labels = F.split("host", r"\.")
    max_depth = rules.agg(F.coalesce(F.max(F.size(host_labels)), F.lit(1))).first()[0]
    rule = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    depths = F.sequence(F.lit(1), F.least(F.size(host_labels), F.lit(max_depth)))
    suffixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(host_labels, -depth, depth), ".")
    )
    hosts = urls.select("host").distinct().withColumn("suffix", F.explode(suffixes))
    host_rules = join_lookup(
        hosts,
        rules.select(F.col("host").alias("suffix"), rule.alias("rule")),
        ["suffix"],
    )
    joined = join_lookup(
        urls,
        host_rules.groupBy("host").agg(F.collect_set("rule").alias("rules")),
        ["host"],
        "left",
    )
    best_match = F.array_max(
        F.filter("rules", lambda candidate: F.col("path").startswith(candidate["path"]))
    )
    return joined.withColumns(
        {"rule": best_match["name"], "verdict": best_match["verdict"]}
    ).drop("rules")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges of the host link graph, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER))
    return links.filter("source != '' AND source != target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from `seeds`, which has the same columns.

    A host's score is its seed plus `damping` times the contributions of its neighbours, each of which splits
    its score evenly across its edges. This is personalised PageRank in units of one seed, so thresholds are
    independent of graph size. Each iteration propagates only the previous iteration's deltas and is
    materialized. Iteration stops once every delta is below `tolerance`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "propagation settles only with a damping below 1 and a positive tolerance"
        )
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (forward, host, next)"
    )
    edges = materialize(links.selectExpr(bidirectional_expr))
    degrees = materialize(
        edges.groupBy("forward", "host").agg(F.count("*").alias("degree"))
    )
    seed_scores = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (forward, gain)",
    )
    deltas = [materialize(seed_scores.filter("gain > 0"))]
    while not deltas[-1].filter(F.col("gain") >= tolerance).isEmpty():
        contribution = (damping * F.col("gain") / F.col("degree")).alias("share")
        outgoing = (
            deltas[-1]
            .join(degrees, ["forward", "host"])
            .select("forward", "host", contribution)
        )
        incoming = join_lookup(edges, outgoing, ["forward", "host"]).groupBy(
            F.col("next").alias("host"), "forward"
        )
        deltas.append(materialize(incoming.agg(F.sum("share").alias("gain"))))
    totals = [
        F.zeroifnull(F.sum(F.when(F.col("forward") == forward, F.col("gain"))))
        for forward in (True, False)
    ]
    return (
        union_all(deltas).groupBy("host").agg(*totals).toDF("host", "trust", "distrust")
    )
