"""Allow and block rules for URLs, matched as hashed host-suffix and path-prefix expressions.

Each URL is expanded into a few candidate expressions: ``a.example.net/en/1`` into ``net/``, ``example.net/en/``
and so on. Candidates are equi-joined to the rules on the first four bytes of their SHA-256, matches are verified
against the full digest, and the highest-precedence rule is selected. Only Spark built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
PREFIX_HEX_DIGITS = 8

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")), _UPPER, _LOWER
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from a small set of (verdict, host, path) tuples."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(
            rule_structs.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return the id, ``host``, ``path``, matched ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` may be of any size and has the columns ``verdict`` (allow or block), ``host`` and ``path``, which is
    empty or starts with a slash. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by longer host, then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``. This includes null and malformed URLs, whose host and path
    are empty.

    Rules without a host are ignored, a null rule path is treated as empty, and any other malformed rule raises
    ``ValueError``. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    rules = _validate_rules(rules)
    hashed_rules = _with_hash_prefix(
        rules.withColumn("expression", F.concat("host", "path"))
    )
    precedence = F.struct(
        F.length("expression").alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        "expression",
    )
    distinct_rules = hashed_rules.groupBy("prefix", "digest").agg(
        F.max(precedence).alias("rule")
    )
    # Keep one row per prefix to avoid join fan-out. Rules share a prefix only on a hash collision.
    rule_by_digest = F.map_from_entries(F.collect_list(F.struct("digest", "rule")))
    lookup = distinct_rules.groupBy("prefix").agg(
        rule_by_digest.alias("rule_by_digest")
    )

    urls = pages.select(
        F.col(id_col).alias("id"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    candidates = _with_hash_prefix(
        urls.select(
            "*",
            F.posexplode_outer(_lookup_expressions(rules)).alias(
                "position", "expression"
            ),
        )
    )
    best_matches = (
        join_lookup(candidates, lookup, ["prefix"], "left", spread_by="id")
        .groupBy("id", "host", "path")
        .agg(
            F.max(F.try_element_at("rule_by_digest", "digest")).alias("rule"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("rows"),
        )
    )
    return best_matches.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.expression").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    rules = rules.filter(F.col("host") != "").select(
        "verdict",
        F.translate("host", _UPPER, _LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~F.col("host").contains("/")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    if malformed := rules.filter(~F.coalesce(is_valid, F.lit(False))).first():
        raise ValueError(f"malformed URL rule: {malformed}")
    return rules


def _with_hash_prefix(rows: DataFrame) -> DataFrame:
    prefix = F.conv(F.substring("digest", 1, PREFIX_HEX_DIGITS), 16, 10).cast("long")
    return rows.withColumn("digest", F.sha2("expression", 256)).withColumn(
        "prefix", prefix
    )


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build candidate expressions from the ``host`` and ``path`` columns, limited to the shapes found in ``rules``.

    A shape is a (host label count, path length, trailing slash) tuple. The number of shapes is bounded by the
    longest rule rather than the rule count, so they are collected and inlined in the plan as literals.
    """
    shapes = rules.select(
        F.size(F.split("host", r"\.")), F.length("path"), F.col("path").endswith("/")
    ).distinct()
    shapes_sql = ", ".join(
        f"({labels}, {length}, {slash})"
        for labels, length, slash in sorted(shapes.collect())
    )
    shape_array = F.expr(f"array({shapes_sql})").cast(
        "array<struct<labels: int, length: int, slash: boolean>>"
    )

    def path_prefix(shape: Column) -> Column:
        return F.left("path", shape["length"])

    def matches_shape(shape: Column) -> Column:
        return (F.length("path") >= shape["length"]) & (
            path_prefix(shape).endswith("/") == shape["slash"]
        )

    def build_expression(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(host_suffix, path_prefix(shape))

    return F.array_distinct(
        F.transform(F.filter(shape_array, matches_shape), build_expression)
    )
