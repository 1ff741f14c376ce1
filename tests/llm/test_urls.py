from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from aisleflow.llm import queries
from aisleflow.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from aisleflow.llm.definitions import URL_VERDICTS_SQL
from aisleflow.llm.urls import apply_url_rules
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    assert_matches_sql,
    assert_no_python_execution,
    documents,
    create_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RULE_SCHEMA = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))


def pages(spark, urls):
    return documents(spark, urls).toDF("page_id", "url")


def test_verdicts_match_reference_sql_without_join(spark, any_corpus):
    verdicts_df = queries.url_verdicts(spark, any_corpus)
    assert_matches_sql(verdicts_df, any_corpus, URL_VERDICTS_SQL)
    assert_no_python_execution(verdicts_df)
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 7 == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df)
    assert universe_df.filter(cascade.contains(col("key")) != is_member).isEmpty()
    assert len(cascade.levels) > 3 and len(cascade.bits) < 2 * 60_000 / 7
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe_df.filter(is_member), universe_df, most_bytes=100)


@pytest.mark.parametrize("most_bytes", [MAX_CASCADE_BYTES, 100])
def test_verdicts_match_brute_force_with_and_without_cascade(spark, most_bytes):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/a", "/b"], k=rng.randint(0, 3)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path() for _ in range(1_500)]

    def get_expected_match(host: str, path: str) -> tuple[str | None, str]:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "block")
        )

    rules_df = create_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    verdicts_df = apply_url_rules(
        pages(spark, [f"http://{host}{path}" for host, path in urls]),
        rules_df,
        "block",
        most_bytes,
    )
    assert ("Join" in get_executed_plan(verdicts_df)) == (
        most_bytes < MAX_CASCADE_BYTES
    )
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [(n, *get_expected_match(*url)) for n, url in enumerate(urls)],
    )


def test_handles_edge_case_rules_and_rows(spark):
    rules = [
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        (None, "/", "block"),
        ("b.test", "/", None),
    ]
    long_url = "http://a.test/" + "x" * 100_000
    pages_df = with_conflicting_columns(
        pages(spark, [long_url, "http://b.test/", None])
    ).withColumn("Verdict", lit(0))
    verdicts_df = apply_url_rules(
        pages_df.union(pages_df), create_df(spark, rules, RULE_SCHEMA)
    )
    expected = [(0, "a.test", "block"), (1, None, "allow"), (2, None, "allow")]
    assert_same_rows(verdicts_df.select("page_id", "rule", "verdict"), 2 * expected)
    assert_preserves_conflicting_columns(verdicts_df)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    rules_df = create_df(spark, [("test", "/", "block")], RULE_SCHEMA)
    assert apply_url_rules(pages(spark, []), rules_df).collect() == []
    assert (
        apply_url_rules(pages(spark, ["http://test/"]), rules_df.limit(0))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            pages(spark, []), create_df(spark, [("test", "/", "deny")], RULE_SCHEMA)
        )
