"""Tests for URL rules and trust propagation, using synthetic hosts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, uses_python_udf, with_clashing_columns
from tripflow.llm import urls
from tripflow.llm.link_trust import PropagationConfig, classify_urls, score_hosts
from tripflow.llm.queries import URL_RULES
from tripflow.llm.urls import ALLOW, BLOCK, UrlRule


def create_pages_df(spark, records):
    return with_clashing_columns(
        create_df(spark, records, "page_id bigint, url string, html string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?q=/de/#x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?x=/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "x\n://org/fr/\n://b": ("org", "/fr/\n://b", "org/fr/"),
        "://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/"),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    host = urls.url_host(F.col("url"))
    path = urls.url_path(F.col("url"))
    rule = urls.matching_rule(host, path, URL_RULES)["name"]
    actual = (
        create_df(spark, zip(expected), "url string")
        .select("url", host, path, rule)
        .collect()
    )
    assert {url: tuple(values) for url, *values in actual} == expected


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF = 'HTTPS://One.test/a'><a href=//two.test><a href="/local">
        <a data-href="http://no.test"><link href="http://style.test/"><a href="http://one.test#">"""
    (hosts,) = spark.range(1).select(urls.linked_hosts(F.lit(html))).first()
    assert hosts == ["one.test", "two.test"]


def test_scores_match_personalized_pagerank_from_matrix_powers(spark, no_broadcasts):
    rng = random.Random(1)
    host_count = 30
    iterations = 7
    links = {
        (rng.randrange(host_count - 3), rng.randrange(host_count)) for _ in range(60)
    }
    links = sorted(
        links | {(0, i) for i in range(1, 20)} | {(i, 1) for i in range(2, 25)}
    )
    seed_weights = np.zeros((host_count, 2))
    seed_weights[[0, 4], 0], seed_weights[[1, 9], 1] = (1, 0.5), (1, 0.25)
    edges = create_df(
        spark, [(f"h{a}", f"h{b}") for a, b in links], "source string, target string"
    )
    seeds = [(f"h{i}", *row) for i, row in enumerate(seed_weights.tolist())]
    seeds = create_df(spark, seeds, "host string, trust double, distrust double")
    scores = score_hosts(
        edges, seeds, PropagationConfig(iterations=iterations, edges_per_part=4)
    )
    actual = {host: host_scores for host, *host_scores in scores.rows.collect()}

    adjacency = np.zeros((host_count, host_count))
    adjacency[*zip(*links)] = 1
    for score_index, matrix in enumerate((adjacency, adjacency.T)):
        transition = (
            0.85 * (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T
        )
        path_weights = sum(
            np.linalg.matrix_power(transition, hops) for hops in range(iterations + 1)
        )
        ranks = path_weights @ seed_weights[:, score_index]
        assert [
            actual[f"h{i}"][score_index] for i in range(host_count)
        ] == pytest.approx(ranks / ranks.mean())


def test_distrust_propagates_only_to_hosts_linking_to_blocked_host(spark):
    def make_page(page_id, host, *targets):
        return (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="http://{t}/">' for t in targets),
        )

    records = [
        make_page(1, "spam.test", "victim.test"),
        make_page(2, "farm.test", "spam.test"),
        make_page(3, "feeder.test", "farm.test"),
        make_page(4, "victim.test"),
        make_page(5, "good.test", "friend.test"),
        make_page(6, "friend.test", "good.test"),
        make_page(6, "friend.test", "good.test"),
        (None, None, None),
        (8, "http://alone.test/", "<a " * 300_000),
    ]
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "good.test")]
    classified_df = classify_urls(
        create_pages_df(spark, records), rules, PropagationConfig(iterations=4)
    )
    actual = classified_df.orderBy("page_id").collect()
    assert [row.page_id for row in actual] == [None, 1, 2, 3, 4, 5, 6, 6, 8]
    assert [row.page_id for row in actual if row.verdict == BLOCK] == [1, 2, 3]
    assert [row.page_id for row in actual if row.trust > 0] == [5, 6, 6]
    assert not uses_python_udf(classified_df)


def test_empty_input_produces_no_rows(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), [], PropagationConfig(iterations=2)
        ).collect()
        == []
    )
