"""All addresses here are made up for the tests."""

import numpy as np

from starloom.llm import jobs
from starloom.llm.url_filter import extract_host_links, classify_urls, propagate_trust
from tests.llm.corpus import assert_matches_corpus_sql, table
from tests.support import assert_same_rows, to_multiset, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="http://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://shop.com/": ("shop.com", "/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, "allow"),
        "https://A.Example.COM/en/x?q=/y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://net/es/\nmore://b.com/": (
            "net",
            "/es/\nmore://b.com/",
            "net/es/",
            "block",
        ),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://b.net?/fr/": ("b.net", "", None, "allow"),
        f"http://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(
        spark,
        [(page_id, url, None) for page_id, url in enumerate(cases)] * 2
        + [(None, None, "")],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, table(spark, jobs.URL_RULES, RULES_SCHEMA)
    ).drop("trust", "distrust")
    expected = [
        (page_id, *outcome) for page_id, outcome in enumerate(cases.values())
    ] * 2
    assert to_multiset(classified_df) == to_multiset([*expected, (None, *cases[None])])


def test_block_rule_takes_precedence_on_tie(spark):
    rules_df = table(
        spark,
        [
            ("a", "/", "allow"),
            ("a", "/", "block"),
            ("a", "/x", None),
            (None, "/", "allow"),
        ],
        RULES_SCHEMA,
    )
    assert (
        classify_urls(
            table(spark, [(1, "http://a/x", None)], PAGES_SCHEMA), rules_df
        ).first()["verdict"]
        == "block"
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF='HTTPS://B.test/p'> <a href=//c.test> <a href="/own"> <a href="http://a.test/self">
        <img src="http://d.test/"> <a data-href="http://e.test/"> <a href="mailto:f.test">""" + make_html_links(
        "b.test"
    )
    pages_df = table(
        spark,
        [(1, "http://a.test/", "x" * 10**6 + html), (2, None, html)],
        PAGES_SCHEMA,
    )
    assert to_multiset(extract_host_links(pages_df)) == to_multiset(
        [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "spam": ["victim"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "library": ["news"],
        "news": ["spam"],
    }
    hosts = [*links, "victim", "alone"]
    pages_df = table(
        spark,
        [
            (1, f"http://{host}/", make_html_links(*links.get(host, [])))
            for host in hosts
        ],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df,
        table(spark, [("spam", "/", "block"), ("library", "/", "allow")], RULES_SCHEMA),
    )
    expected = [
        ("spam", "block", 0.85**2, 1.0),
        ("farm", "block", 0.0, 0.85 / 2),
        ("feeder", "block", 0.0, 0.85**2 / 2),
        ("library", "allow", 1.0, 0.85**2 / 2),
        ("news", "allow", 0.85, 0.85 / 2),
        ("victim", "allow", 0.85**3, 0.0),
        ("alone", "allow", 0.0, 0.0),
    ]
    assert_same_rows(
        collect_rows(classified_df.select("host", "verdict", "trust", "distrust")),
        expected,
    )
    assert not any(
        keyword in classified_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_scores_solve_pagerank_equations_on_cyclic_graph_with_hub(shuffling):
    rng = np.random.default_rng(8)
    adjacency = rng.random((40, 40)) < 0.06
    seeds = rng.random((40, 2)) * (rng.random((40, 2)) < 0.2)
    adjacency[1:30, 0] = True
    links_df = table(
        shuffling,
        np.argwhere(adjacency).astype(str).tolist(),
        "source string, target string",
    )
    seed_rows = [(str(host), *weights) for host, weights in enumerate(seeds.tolist())]
    actual = np.zeros((40, 2))
    scores_df = propagate_trust(
        links_df,
        table(shuffling, seed_rows, "host string, trust double, distrust double"),
        0.3,
        1e-4,
    )
    for host, *host_scores in collect_rows(scores_df):
        actual[int(host)] = host_scores
    for column, matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        assert np.allclose(
            actual[:, column],
            np.linalg.solve(np.eye(40) - 0.3 * transition_matrix.T, seeds[:, column]),
            atol=2e-4,
        )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
        ).count()
        == 0
    )


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.page_verdicts(spark, sample_dir), "page_rules", sample_dir
    )
