"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import pytest

from skyledger.llm import urls
from skyledger.llm.queries import url_verdicts
from skyledger.llm.statements import URL_VERDICTS
from skyledger.llm.urls import apply_url_rules, create_rule_table
from tests.llm.corpus import frame, run_reference_sql
from tests.support import assert_same_result, sorted_rows


def test_verdicts_match_reference_sql_without_python_udfs(spark, corpus_dir):
    result_df = url_verdicts(spark, corpus_dir)
    assert_same_result(result_df, run_reference_sql(URL_VERDICTS, corpus_dir))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "NestedLoop",
            "Cartesian",
        )
    )


@pytest.mark.parametrize("digits", [8, 1], ids=["few collisions", "many collisions"])
def test_selects_most_specific_rule_despite_hash_collisions(
    spark, monkeypatch, as_if_large, digits
):
    monkeypatch.setattr(urls, "PREFIX_HEX_DIGITS", digits)
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), rng.choice(
            [path] * 5 + [""]
        )

    def evaluate_rules(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule_host + rule_path),
                len(rule_host),
                verdict == "block",
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matches, default=(None, "review"))[-2:]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    url_rows = [(i % 150, *generate_host_and_path()) for i in range(200)] * 2
    pages_df = frame(
        spark,
        "pages",
        [(id_, f"http://{host.upper()}{path}?/x") for id_, host, path in url_rows],
    )
    expected = sorted(
        (id_, *evaluate_rules(host, path)) for id_, host, path in url_rows
    )
    assert (
        sorted_rows(
            apply_url_rules(pages_df, create_rule_table(spark, rules), default="review")
        )
        == expected
    )


def test_allows_by_default_and_handles_null_ids_and_long_urls(spark):
    pages_df = frame(
        spark,
        "pages",
        [
            (None, None),
            (None, None),
            (1, "http://" + "a." * 50_000 + "b" + "/x" * 50_000),
        ],
    )
    actual = sorted_rows(
        apply_url_rules(pages_df, create_rule_table(spark, [])), "page_id", "verdict"
    )
    assert actual == [(None, "allow"), (None, "allow"), (1, "allow")]
    assert sorted_rows(
        apply_url_rules(pages_df, create_rule_table(spark, [("block", "B", "/x")])),
        "rule",
    ) == [(None,), (None,), ("b/x",)]


@pytest.mark.parametrize(
    "rule",
    [("deny", "a", "/"), (None, "a", "/"), ("block", "a/b", "/"), ("block", "a", "b")],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="malformed URL rule"):
        apply_url_rules(frame(spark, "pages", []), create_rule_table(spark, [rule]))
