"""Filter pages using host and path allow/block rules and a URL blocklist.

Rules and blocklisted URLs are stored as keys in a single blocked Bloom filter. Each page probes it
with its canonical URL and every host suffix and path prefix that could match a rule. Only candidate
matches reach the exact hash join, which removes false positives, so the lists can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.llm.bloom import build_bloom_filter, probe_bloom_filter
from retally.llm.columns import lower_ascii, null_to_empty
from retally.operators.lookup import salted_join
from retally.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or an empty string."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Return the path (end of the host up to ``?`` or ``#``), or an empty string."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, default ports, ``www.``, trailing dot and slash, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    params = F.split(
        F.regexp_extract(null_to_empty(url), r"://[^?#]*\??([^#]*)", 1), "&"
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`filter_urls` from a short list of ``(verdict, host, path)``."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def filter_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, bits_per_key: int = 16
) -> DataFrame:
    """Classify each ``url`` using ``rules`` (``verdict``, ``host``, ``path``) and ``blocklist`` (``url``).

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The
    longest matching rule wins; ties go to the longer host, then to ``block``. If no rule matches, a
    page is blocked when its canonical URL is in the blocklist and allowed otherwise.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and
    ``verdict`` for every row, including duplicates. A null URL, or one without ``://``, has an empty
    host and path and is allowed. Entries without a host and rules with an unknown verdict are ignored.
    """
    is_valid = (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    rules = rules.filter(is_valid).select(
        "verdict",
        lower_ascii("host").alias("host"),
        null_to_empty("path").alias("path"),
    )
    entries = materialize(
        _build_rule_entries(rules).unionByName(
            _build_url_entries(blocklist), allowMissingColumns=True
        )
    )

    url_parts = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "canonical_url": canonicalize_url("url"),
    }
    parsed = materialize(pages.select("page_id", "url").withColumns(url_parts))
    page_key = F.struct("page_id", "url").alias("page")
    probes = parsed.select(page_key, F.explode(_build_probe_keys(rules)).alias("key"))
    candidates = materialize(
        probe_bloom_filter(probes, build_bloom_filter(entries, bits_per_key))
    )

    matches = salted_join(candidates, entries, "key", strategy="shuffle_hash")
    page_matches = matches.groupBy("page").agg(
        F.max("ruling").alias("ruling"), F.bool_or(F.isnull("ruling")).alias("listed")
    )
    is_listed = F.col("listed").eqNullSafe(True)
    verdict = F.coalesce("ruling.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW))
    joined = parsed.select("*", page_key).join(page_matches, "page", "left")
    return joined.select(
        *parsed.columns,
        "ruling.rule",
        is_listed.alias("listed"),
        verdict.alias("verdict"),
    )


def _rule_key(host: Column, path: Column) -> Column:
    # Canonical URLs never contain "#", so rule keys cannot collide with URL keys.
    return F.concat(host, F.lit("#"), path)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Return each rule's ``key`` and a ``ruling`` struct whose maximum is the highest-priority rule."""
    rule = F.concat("host", "path").alias("rule")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule,
    )
    key = _rule_key(F.col("host"), F.col("path")).alias("key")
    return rules.groupBy(key).agg(F.max(priority).alias("ruling"))


def _build_url_entries(blocklist: DataFrame) -> DataFrame:
    return blocklist.select(canonicalize_url("url").alias("key")).dropna().distinct()


def _build_probe_keys(rules: DataFrame) -> Column:
    """Return a page's canonical URL, plus its host and path truncated to each length used by a rule.

    Only distinct lengths are collected to the driver, so their count is bounded by the longest rule.
    """
    host_label_count = F.size(F.split("host", r"\."))
    distinct_sizes = rules.agg(
        F.collect_set(host_label_count), F.collect_set(F.length("path"))
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in distinct_sizes
    )

    def build_suffix_keys(count: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -count)
        lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))
        return F.transform(
            lengths, lambda length: _rule_key(suffix, F.left("path", length))
        )

    rule_keys = F.flatten(
        F.transform(
            F.filter(label_counts, lambda count: count <= host_label_count),
            build_suffix_keys,
        )
    )
    return F.array_compact(F.array_append(rule_keys, F.col("canonical_url")))
