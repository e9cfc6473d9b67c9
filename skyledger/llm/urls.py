"""Classify URLs against host and path allow/block rules, using equi-joins on hashes.

Each URL is expanded into every host-suffix and path-prefix expression that could match a rule.
These are joined to the rules' four-byte hash prefixes, a table that stays small even for a huge
list. The few candidates are verified by full SHA-256, and the highest-precedence rule applies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per ``page_id, url`` row.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match wins; ties go to the longer host, then
    to a block. With no match, ``rule`` is null and the verdict is ``default``. A null rule path is
    treated as empty, rules without a host are ignored, and duplicate pages are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rule_index = materialize(_build_rule_index(rules))
    host, path = (
        F.regexp_extract(F.ifnull("url", F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )

    expressions = _build_lookup_expressions(
        parsed.select("host", "path").distinct(), rule_index
    )
    best_matches = (
        _with_digest(expressions, "expression")
        .join(
            materialize(rule_index.select("hash_prefix").distinct()),
            "hash_prefix",
            "left_semi",
        )
        .join(rule_index.select("digest", "precedence"), "digest")
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
    )
    # Force a sort-merge join: the matches grow with the number of pages, but compress so well
    # that Spark would otherwise broadcast them.
    return parsed.join(
        materialize(best_matches).hint("merge"), ["host", "path"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _with_digest(df: DataFrame, column: str) -> DataFrame:
    digest = F.unhex(F.sha2(column, 256))
    return df.withColumn("digest", digest).withColumn(
        "hash_prefix", F.substring("digest", 1, 4)
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Deduplicate the rules and compute their digest, label count, path length and precedence."""
    verdict_error = F.raise_error(F.lit(f"a rule's verdict must be one of {VERDICTS}"))
    normalized = rules.filter("host != ''").select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("says"),
    )
    # A URL's path is empty or starts with a slash, so no other rule path can match.
    grouped = normalized.filter("left(path, 1) IN ('', '/')").groupBy("host", "path")
    rule_metadata = grouped.agg(F.max("says").alias("verdict")).selectExpr(
        "size(split(host, '[.]')) AS n_labels",
        "struct(length(path) AS length, endswith(path, '/') AS is_folder) AS cut",
        "struct(length(host || path) AS length, length(host) AS host_length,"
        " host || path AS rule, verdict) AS precedence",
    )
    return _with_digest(rule_metadata, "precedence.rule")


def _build_lookup_expressions(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Explode each ``host, path`` into one row per candidate lookup ``expression``.

    Only host label counts and path lengths that occur in the rules are generated, so the longest
    rule bounds the fan-out.
    """
    label_counts, path_specs = rule_index.agg(
        F.collect_set("n_labels"), F.collect_set("cut")
    ).first()

    def to_sql_array(values: list[int]) -> str:
        return f"CAST(array({', '.join(map(str, sorted(values)))}) AS array<int>)"

    folder_lengths = to_sql_array(
        [spec.length for spec in path_specs if spec.is_folder]
    )
    other_lengths = to_sql_array(
        [spec.length for spec in path_specs if not spec.is_folder]
    )
    suffixes = f"""transform(filter({to_sql_array(label_counts)}, n -> n <= size(split(host, '[.]'))),
                             n -> substring_index(host, '.', -n))"""
    prefixes = f"""transform(array_union(filter({folder_lengths}, n -> substr(path, n, 1) = '/'),
                                         filter({other_lengths}, n -> n <= length(path))),
                             n -> left(path, n))"""
    return (
        urls.withColumn("suffix", F.explode(F.expr(suffixes)))
        .withColumn("prefix", F.explode(F.expr(prefixes)))
        .selectExpr("host", "path", "suffix || prefix AS expression")
    )
