"""Apply URL allow and block rules without joining or shuffling the pages.

A rule consists of a host and a path prefix. Each URL has a few candidate *keys* that could match a rule: a host suffix
followed by a path prefix. One Bloom filter cascade, built over the keys of all pages, determines exactly which keys are
rules. A second identifies the block rules. Rule lists too large for a cascade fall back to an equivalent join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from aisleflow.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLargeError,
    build_cascade,
)
from aisleflow.llm.columns import ascii_lower, let, text_or_empty, unnest_row, nest_row
from aisleflow.operators.joins import salted_join
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.session import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host and any port, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return let(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), ascii_lower)


def extract_path(url: Column) -> Column:
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null path is treated as empty. The longest rule takes precedence, with ties
    going to the longer host. A rule listed with both verdicts blocks, and rules without a host or verdict are ignored.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` is null and the verdict
    is ``default``. Duplicate rows are preserved. ``pages`` is scanned three times and must not change between scans.
    """
    url = text_or_empty("url")
    parsed = nest_row(
        pages,
        url=struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
    )
    parsed = parsed.select("row", inline(array("url")))
    rules = materialize(_filter_valid_rules(rules), "rules")
    if (
        default not in (ALLOW, BLOCK)
        or not rules.filter(~col("verdict").isin(ALLOW, BLOCK)).isEmpty()
    ):
        raise ValueError(f"A verdict has to be {ALLOW!r} or {BLOCK!r}")
    keys = _keys(_distinct_rule_lengths(rules))
    try:
        matched = _match_by_cascades(parsed, rules, keys, max_bytes)
    except CascadeTooLargeError:
        matched = _match_by_join(parsed, rules, keys)
    verdict = when(isnull("rule"), default).when(col("blocks"), BLOCK).otherwise(ALLOW)
    return unnest_row(
        matched.withColumn("verdict", verdict), "host", "path", "rule", "verdict"
    )


def _match_by_cascades(
    urls: DataFrame, rules: DataFrame, keys: Column, max_bytes: int
) -> DataFrame:
    """Add each URL's best matching ``rule`` and its ``blocks`` flag using Bloom filter cascades."""
    rule_filter = build_cascade(rules, urls.select(inline(keys)), max_bytes)
    block_filter = build_cascade(
        rules.filter(col("verdict") == BLOCK), rules, max_bytes
    )
    best = array_max(
        F.filter(keys, lambda candidate: rule_filter.contains(candidate["key"]))
    )
    return urls.withColumn("rule", prevent_inlining(best["key"])).withColumn(
        "blocks", block_filter.contains(col("rule"))
    )


def _match_by_join(urls: DataFrame, rules: DataFrame, keys: Column) -> DataFrame:
    """Add ``rule`` and ``blocks`` using joins, which scale to any number of rules.

    Both joins are salted because candidate keys and full addresses can each be skewed.
    """
    address = struct("host", "path").alias("address")
    candidates = urls.select("host", "path").distinct().select(address, inline(keys))
    block_flags = rules.groupBy("key").agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    matches = salted_join(candidates, block_flags, ["key"], "address").groupBy(
        "address"
    )
    best = matches.agg(
        F.max(struct("length", "host_rank", col("key").alias("rule"), "blocks")).alias(
            "best"
        )
    )
    salted_urls = urls.select(
        "*", address, xxhash64(col("row").cast("string")).alias("spread")
    )
    return salted_join(
        salted_urls,
        best.select("address", "best.rule", "best.blocks"),
        ["address"],
        "spread",
        "left",
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules that can match a URL. Their paths are empty or start with a slash, so keys are unambiguous."""
    normalized = rules.select(
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    is_valid = (
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isNotNull()
    )
    return normalized.filter(is_valid).withColumn("key", concat("host", "path"))


def _distinct_rule_lengths(rules: DataFrame) -> Column:
    """Return the rules' distinct (host label count, path length) pairs as a constant array column."""
    lengths = struct(
        size(split("host", r"\.")).alias("labels"), length("path").alias("path_length")
    )
    [lengths_json] = rules.agg(to_json(collect_set(lengths))).first()
    return from_json(lit(lengths_json), "array<struct<labels: int, path_length: int>>")


def _keys(rule_lengths: Column) -> Column:
    """Build candidate keys from ``host`` and ``path`` for the rule lengths, as structs that sort by precedence."""

    def build_key(lengths: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -lengths["labels"]
        )
        key = concat(domain, left("path", lengths["path_length"]))
        return struct(
            length(key).alias("length"),
            (-lengths["path_length"]).alias("host_rank"),
            key.alias("key"),
        )

    return transform(
        F.filter(
            rule_lengths, lambda lengths: lengths["path_length"] <= length("path")
        ),
        build_key,
    )
