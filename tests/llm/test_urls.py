"""Tests for URL rules and boosted trees. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from tailrace.llm.boosting import BoostingConfig, fit_trees
from tailrace.llm.queries import URL_RULES
from tailrace.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    entropy,
    fit_url_model,
    apply_url_rules,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, plan, values

URL_RULE_CASES = [
    (
        "ftp://WWW.Example.com/en/x?a=/b#c",
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://a.b.example.com/en/", "a.b.example.com", "/en/", "example.com/en/", BLOCK),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x\n://net/es/\n?://com/", "net", "/es/\n", "net/es/", BLOCK),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://ÉX.net:80/fr/", "Éx.net:80", "/fr/", None, None),
    (
        "http://a.net/fr/" + "x" * 200_000,
        "a.net",
        "/fr/" + "x" * 200_000,
        "net/fr/",
        BLOCK,
    ),
    *((url, "", "", None, None) for url in ("example.com/en/", "", None, None)),
]


def address(seed: int) -> tuple[str, str]:
    """Generate a URL and its expected verdict.

    A URL is blocked if its top-level domain is `.invalid`, or if it has both a long
    numeric path and multiple query parameters.
    """
    rng, (host, page) = random.Random(seed), words(seed, 2)
    has_blocked_tld, has_digits, has_params = (
        rng.random() < probability for probability in (0.2, 0.5, 0.5)
    )
    path = rng.randrange(10**24, 10**25) if has_digits else page
    url = f"https://{host}.{'invalid' if has_blocked_tld else 'example'}/{path}{'?a&b&c' * has_params}"
    return url, BLOCK if has_blocked_tld or (has_digits and has_params) else ALLOW


def test_applies_longest_matching_rule_and_falls_back_to_model(small):
    pages = with_conflicting_columns(
        make_df(small, (row[:1] for row in URL_RULE_CASES), "url string")
    )
    columns = ["url", "host", "path", "rule", "verdict"]
    assert (
        apply_url_rules(pages, URL_RULES).select(*columns).collect() == URL_RULE_CASES
    )

    untrained_model = fit_url_model(
        make_df(small, [("http://a.com/", None)], "url string, verdict string")
    )
    predictions = untrained_model.judge(pages, URL_RULES).collect()
    assert [(row.verdict, row.score) for row in predictions] == [
        (row[4] or ALLOW, 0.5) for row in URL_RULE_CASES
    ]
    assert_conflicting_columns_preserved(
        predictions, replaced=["host", "verdict", "score"]
    )


def test_first_rule_wins_when_lengths_tie(small):
    rules = [Rule(BLOCK, "a.org"), Rule(ALLOW, "org", "/b/")]
    pages = make_df(small, [("http://a.org/b/",)], "url string")
    verdicts = [
        apply_url_rules(pages, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ]
    assert verdicts == [BLOCK, ALLOW]


def test_classifies_held_out_urls_without_python_udfs(small):
    rows = [*map(address, range(600)), (None, BLOCK), ("", ALLOW)]
    model = fit_url_model(
        make_df(small, rows, "url string, verdict string"), boosting=BoostingConfig(3)
    )
    predictions = model.judge(
        make_df(
            small, map(address, range(600, 800)), "url string, truth string"
        ).distinct()
    )
    assert predictions.where("verdict = truth").count() >= 190
    assert not re.search("Python|Pandas|Arrow", plan(predictions))


def test_stump_leaf_values_equal_newton_step(small):
    train_df = make_df(
        small, [(n, n % 2, n >= 30) for n in range(60)], "x int, noise int, y boolean"
    )
    [tree] = fit_trees(
        train_df, ["noise", "x"], "y", BoostingConfig(1, 1, learning_rate=1, bins=4)
    ).trees
    assert tree.splits == {1: ("x", 29)}
    assert tree.values == pytest.approx({2: -15 / 8.5, 3: 15 / 8.5})


def test_entropy_in_bits(small):
    texts = make_df(small, zip(["", "aaa", "abab", "a.é😀"]), "text string")
    assert values(texts.select(entropy(col("text")).alias("bits")), "bits") == [
        0,
        0,
        1,
        2,
    ]
