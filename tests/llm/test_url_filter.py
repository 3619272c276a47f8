"""Tests for URL filtering. All hosts and pages are synthetic."""

from contextlib import nullcontext

import numpy as np
import pandas as pd
import pytest

from onwing.llm import queries
from onwing.llm.url_filter import (
    PropagationSettings,
    extract_host_links,
    classify_urls,
    build_rule_table,
)
from tests.llm.support import (
    PYTHON_NODES,
    table,
    with_conflicting_columns,
    without_broadcasts,
)
from tests.support import get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_pages_with_links(spark, links):
    pages = [
        (
            page_id,
            f"https://{host}/",
            "".join(f'<a href="https://{target}/page">x</a>' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    return table(spark, pages, PAGES_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://net/#://org/fr/": ("net", "/", "net/", "block"),
        "http://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", "allow"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://example.com/de/2": ("example.com", "/de/2", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        f"http://{'a.' * 99_999}net/": (f"{'a.' * 99_999}net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)] + [
        (None, "ftp://b.net/", "<a " * 50_000)
    ] * 2
    rules = build_rule_table(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    result = classify_urls(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)),
        with_conflicting_columns(rules),
    )
    actual = [row[1:5] for row in result.orderBy("page_id").collect()]
    assert actual == [("b.net", "/", "net/", "block")] * 2 + list(expected.values())


def test_extracts_anchor_links_and_ignores_comments_and_scripts(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test?x> <a href="/own"> <a href="http://home.test/">
        <!-- <a href="http://comment.test"> --> <script>"<a href='http://script.test'>"</script>
        <a data-href="http://data.test"> <link href="http://style.test"> <a href="mailto:a@mail.test">"""
    links = extract_host_links(
        table(spark, [(1, "http://home.test/", html)] * 2, PAGES_SCHEMA)
    )
    assert sorted(links.collect()) == [
        ("home.test", "one.test"),
        ("home.test", "two.test"),
    ]


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "salted"])
def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(
    spark, stored_plans, huge
):
    links = {
        "good": ["press"],
        "press": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    links |= {"mirror": ["unfetched.bad"], "island": []}
    with without_broadcasts(spark) if huge else nullcontext():
        result = classify_urls(
            make_pages_with_links(spark, links),
            build_rule_table(spark, allow=["good/"], block=["bad/"]),
        )
        assert {row.host for row in result.collect() if row.verdict == "block"} == {
            "bad",
            "farm",
            "feeder",
            "mirror",
        }
    assert not PYTHON_NODES.search("".join([*stored_plans, get_physical_plan(result)]))


@pytest.mark.parametrize(
    "settings",
    [PropagationSettings(damping=0.4), PropagationSettings()],
    ids=["short reach", "standard"],
)
def test_scores_match_exact_pagerank_on_cyclic_graph(spark, settings):
    adjacency = (np.random.default_rng(0).random((20, 20)) < 0.2) & ~np.eye(
        20, dtype=bool
    )
    links = {
        f"h{host}": [f"h{target}" for target in np.flatnonzero(row)]
        for host, row in enumerate(adjacency)
    }
    rules = build_rule_table(spark, ["h0/", "h1/"], ["h2/"])
    result = (
        classify_urls(make_pages_with_links(spark, links), rules, propagation=settings)
        .orderBy("page_id")
        .toPandas()
    )
    for scores, matrix, seeds in (
        (result.trust, adjacency, [0, 1]),
        (result.distrust, adjacency.T, [2]),
    ):
        transitions = (
            settings.damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        expected = np.linalg.solve(
            np.eye(20) - transitions.T, np.isin(range(20), seeds)
        )
        np.testing.assert_allclose(scores, expected, atol=1e-3)


@pytest.mark.parametrize("score", ["distrust", "trust"])
def test_score_propagates_through_wide_fan_out_and_fan_in(spark, score):
    """Each of the 1,000 intermediate hosts receives a score below the tolerance."""
    edges = [
        edge for i in range(1000) for edge in (("seed", f"h{i}"), (f"h{i}", "far"))
    ]
    if score == "trust":
        rules = build_rule_table(spark, allow=["seed/"])
        links = table(spark, edges, "source string, target string")
    else:
        rules = build_rule_table(spark, block=["seed/"])
        links = table(spark, edges, "target string, source string")
    far_page = classify_urls(
        make_pages_with_links(spark, {"far": []}), rules, links
    ).first()
    assert far_page[score] == pytest.approx(0.85**2)
    assert far_page.verdict == ("allow" if score == "trust" else "block")


def test_empty_tables(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), build_rule_table(spark, block=["net/"])
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages_with_links(spark, {"a": ["b"]}), build_rule_table(spark)
        )
        .first()
        .verdict
        == "allow"
    )


def test_query_classifies_every_page(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir).toPandas()
    assert sorted(result.page_id) == sorted(
        pd.read_parquet(f"{medium_dir}/pages.parquet").page_id
    )
    urls = result.host + result.path
    assert (result.verdict == "block").equals(
        urls.str.contains(r"\.net/(?!en/)|\.example\.com/de/")
    )
