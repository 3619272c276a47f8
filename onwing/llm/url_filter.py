"""URL filtering with allow/block rules, falling back to link-graph scores for hosts that match no rule.

The rules determine the seed hosts. Trust propagates from trusted hosts along their outbound links (personalised
PageRank), and distrust propagates from blocked hosts in reverse, to the hosts that link to them. A host is blocked
when its distrust reaches a threshold and exceeds its trust. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    translate,
    when,
)

from onwing.llm.workspace import MaterialisedTable, Workspace, materialise_result

logger = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

# HTML comments and scripts also match, with an empty capture group, so that links inside them are skipped.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and the threshold for blocking a host.

    Each seed starts with a score of 1, so ``block_at`` is independent of graph size. A host propagates the
    fraction ``damping`` of its incoming score, split evenly across its edges. Propagation stops once all remaining
    iterations together could add at most ``tolerance``, so no score is underestimated by more than that.
    """

    damping: float = 0.85
    block_at: float = 0.2
    tolerance: float = 1e-3

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.block_at > 0 and self.tolerance > 0):
            raise ValueError(f"Invalid settings: {self}")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Build a (``rule``, ``verdict``) DataFrame from short lists of rules such as ``example.org/docs/``."""
    rules_by_verdict = {ALLOW: allow, BLOCK: block}
    rule_dfs = [
        spark.range(1, numPartitions=1).select(
            explode(lit(list(rules)).cast("array<string>")).alias("rule"),
            lit(verdict).alias("verdict"),
        )
        for verdict, rules in rules_by_verdict.items()
    ]
    return reduce(DataFrame.union, rule_dfs)


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from the pages' links, excluding same-host links."""
    targets = array_distinct(
        regexp_extract_all(html_column, lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(url_column).alias("source"), explode(targets).alias("target")
    )
    links = links.where("source != '' AND target != ''").withColumn(
        "target", _lower_ascii(col("target"))
    )
    return links.where("source != target").distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    propagation: PropagationSettings = PropagationSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    ``rules`` has the schema of :func:`build_rule_table` and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest matching rule wins, and block takes precedence
    on ties. Rules with a null or unknown verdict are ignored. Unmatched URLs get their host's verdict from the
    ``links`` graph, which defaults to :func:`extract_host_links` of the pages. Hosts with no propagated score are
    allowed, as are null and malformed URLs, whose host and path are empty. Duplicate rows get the same verdict.

    A host is a trusted seed if the rules allow more than half of its pages, and a blocked seed if host-level rules
    block more than half. Path-level block rules do not count against the rest of the host. A host that appears only
    in the link graph is evaluated by its root path.
    """
    links = (
        extract_host_links(pages, url_column)
        if links is None
        else links.select("source", "target").dropna().distinct()
    )
    with Workspace(pages.sparkSession) as workspace:
        edges = workspace.store(links)
        parsed_rules = workspace.store(_parse_rules(rules))
        url_parts = extract_host(url_column).alias("host"), extract_path(
            url_column
        ).alias("path")
        matched_df = materialise_result(
            _match_rules(
                pages.select(col(id_column).alias("page"), *url_parts),
                parsed_rules,
                workspace,
            )
        ).table
        seeds = _select_seed_hosts(matched_df, edges, parsed_rules, workspace)
        scores = materialise_result(_spread(seeds, edges, propagation, workspace))

    scored_df = scores.attach_to(matched_df, "host", ["page", "path"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= propagation.block_at) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_df.select(
        col("page").alias(id_column),
        "host",
        "path",
        "rule",
        verdict,
        "trust",
        "distrust",
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    valid_df = (
        rules.select("rule", "verdict")
        .where(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    domain = _lower_ascii(substring_index("rule", "/", 1))
    prefix = regexp_extract("rule", "(?s)/.*", 0)
    return valid_df.withColumns({"domain": domain, "prefix": prefix}).where(
        "domain != ''"
    )


def _match_rules(
    urls: DataFrame, rules: MaterialisedTable, workspace: Workspace
) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``, or nulls if none match. Domains are matched once per host."""
    max_labels = (
        rules.table.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    )
    suffixes = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    domains = f"explode(array_distinct({suffixes})) AS domain"
    candidates_df = rules.attach_to(
        urls.select("host").distinct().selectExpr("host", domains), "domain", ["host"]
    )
    ranked_rules = expr(
        "sort_array(collect_list(struct(length(rule) AS size, verdict, rule, prefix)), false) AS rules"
    )
    rules_by_host = workspace.store(candidates_df.groupBy("host").agg(ranked_rules))
    best_match = "get(filter(rules, candidate -> startswith(path, candidate.prefix)), 0) AS deciding"
    matched_df = rules_by_host.attach_to(urls, "host", urls.columns, "left").selectExpr(
        *urls.columns, best_match
    )
    return matched_df.select(*urls.columns, "deciding.rule", "deciding.verdict")


def _select_seed_hosts(
    matched_df: DataFrame,
    edges: MaterialisedTable,
    rules: MaterialisedTable,
    workspace: Workspace,
) -> DataFrame:
    """Return (``host``, ``trusted``) for hosts with a majority of pages allowed, or blocked by host-level rules."""
    verdict_columns = ["host", "rule", "verdict"]
    verdicts = matched_df.select(verdict_columns)
    if edges.n_rows:
        linked_hosts = edges.table.selectExpr(
            "explode(array(source, target)) AS host"
        ).distinct()
        root_urls = linked_hosts.join(
            matched_df.select("host").distinct(), "host", "anti"
        ).withColumn("path", lit("/"))
        verdicts = verdicts.union(
            _match_rules(workspace.store(root_urls).table, rules, workspace).select(
                verdict_columns
            )
        )
    votes = {
        ALLOW: col("verdict") == ALLOW,
        BLOCK: (col("verdict") == BLOCK) & ~col("rule").like("%/_%"),
    }
    majority_flags = [
        (2 * count_if(vote) > count("*")).alias(name) for name, vote in votes.items()
    ]
    by_host = verdicts.groupBy("host").agg(*majority_flags)
    return by_host.where(col(ALLOW) | col(BLOCK)).select(
        "host", col(ALLOW).alias("trusted")
    )


def _spread(
    seeds: DataFrame,
    edges: MaterialisedTable,
    propagation: PropagationSettings,
    workspace: Workspace,
) -> DataFrame:
    """Propagate scores from the seeds and return (``host``, ``trust``, ``distrust``) for each host reached.

    Both scores are updated in the same iterations, on a forward and a reversed copy of the graph. Each iteration
    propagates only the previous iteration's deltas, and a host's score is the sum of its deltas.
    """
    frontier = workspace.store(
        seeds.selectExpr("struct(host, trusted) AS node", "1D AS amount")
    )
    deltas = [frontier.table]
    if edges.n_rows:
        weighted_edges = workspace.store(
            _build_weighted_edges(edges, propagation.damping, workspace)
        ).table
        while (
            _remaining_score_bound(frontier, propagation.damping)
            > propagation.tolerance
        ):
            contributions = frontier.attach_to(
                weighted_edges, "node", ["onward"]
            ).groupBy(col("onward").alias("node"))
            frontier = workspace.store(
                contributions.agg(expr("sum(amount * share) AS amount"))
            )
            deltas.append(frontier.table)
        logger.info("Scores settled after %d steps", len(deltas) - 1)
    by_host = reduce(DataFrame.union, deltas).groupBy("node.host")
    # Round away floating-point differences caused by summation order, so that equal scores compare as equal.
    return by_host.agg(
        expr("round(sum(if(node.trusted, amount, 0)), 9) AS trust"),
        expr("round(sum(if(node.trusted, 0, amount)), 9) AS distrust"),
    )


def _remaining_score_bound(frontier: MaterialisedTable, damping: float) -> float:
    """Return an upper bound on the total score that later iterations can add, all of which could reach one host."""
    frontier_mass = frontier.table.agg(F.sum("amount")).first()[0] or 0.0
    return frontier_mass * damping / (1 - damping)


def _build_weighted_edges(
    edges: MaterialisedTable, damping: float, workspace: Workspace
) -> DataFrame:
    """Build (``node``, ``onward``, ``share``) edges: forward for trust and reversed for distrust."""
    directed_edges = edges.table.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (host, next, trusted)"
    )
    node_edges = directed_edges.selectExpr(
        "struct(host, trusted) AS node", "struct(next AS host, trusted) AS onward"
    )
    weights = workspace.store(
        node_edges.groupBy("node").agg((damping / count("*")).alias("share"))
    )
    return weights.attach_to(node_edges, "node", ["onward"])
