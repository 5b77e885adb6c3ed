"""Allow and block lists for URLs, using only built-in Spark functions.

Testing every rule against every URL does not scale to millions of rules. Instead, each rule is
indexed by its literal token that is least frequent among the URLs. Joining on a URL's tokens yields
a few candidate rules, and only their regular expressions are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    struct,
    translate,
    when,
)

from feedtide.operators.relational import join_null_safe, disable_broadcast, salted_join

# Rule lists up to this size use a broadcast join; larger ones use a salted shuffle join.
BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_RULE = 128
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]++"

# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = rf"(?<![A-Za-z0-9*]){_TOKEN}(?!\*)"

# Sentinel token added to every URL, used to index rules that have no complete literal token.
_ANY_URL = ""


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; ``*`` is a wildcard in either. The longest
    rule takes precedence, with ties going to a block rule, then to the lexicographically last rule.
    A null path is treated as empty, and rules without a host or verdict are ignored. Unmatched URLs
    get the ``default`` verdict.

    Each input row produces one output row, including duplicates and null ids. Other columns are
    ignored.
    """
    url = coalesce(url_column, lit(""))
    urls = pages.select(
        col(id_column).alias("page_id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    host_and_path = concat("host", "path")
    tokens = array_append(_extract_distinct_matches(host_and_path, _TOKEN), _ANY_URL)
    postings = urls.withColumn("token", explode(tokens))

    patterns = _compile_rules(rules)
    estimated_bytes = patterns.agg(
        F.sum(3 * octet_length("rule") + _BYTES_PER_RULE)
    ).first()[0]
    if (estimated_bytes or 0) <= broadcast_bytes:
        rule_tokens = patterns.select(explode("tokens").alias("token")).distinct()
        index = build_rule_index(
            patterns, postings.join(broadcast(rule_tokens), "token", "left_semi")
        )
        candidates = postings.join(broadcast(index), "token")
    else:
        candidates = salted_join(
            postings, build_rule_index(patterns, postings), ["token"], "page_id"
        )

    priority = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    matches = candidates.filter(regexp_like(host_and_path, "regex"))
    best_matches = matches.groupBy(*urls.columns).agg(F.max(priority).alias("winner"))
    return join_null_safe(
        urls, disable_broadcast(best_matches), urls.columns, "left"
    ).select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def build_rule_index(patterns: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each pattern by the ``token`` in its ``tokens`` that has the fewest ``postings``."""
    token_counts = postings.groupBy("token").agg(count("*").alias("urls"))
    rule_tokens = patterns.withColumn("token", explode("tokens"))
    rule_tokens = rule_tokens.join(token_counts, "token", "left").fillna(0, ["urls"])
    rarest_token = min_by("token", struct("urls", "token")).alias("token")
    return rule_tokens.groupBy(*patterns.drop("tokens").columns).agg(rarest_token)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, ``regex`` and the ``tokens`` a match requires."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    prefix_pattern = concat(host, when(path == "", "/").otherwise(path), lit("*"))
    tokens = _extract_distinct_matches(prefix_pattern, _WHOLE_TOKEN)
    return rules.filter((host != "") & col("verdict").isNotNull()).select(
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens).otherwise(array(lit(_ANY_URL))).alias("tokens"),
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _extract_distinct_matches(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
