"""Tests for the Bloom filter and URL allow/block filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from retally.llm.bloom import build_bloom_filter, probe_bloom_filter
from retally.llm.url_filter import canonicalize_url, filter_urls, create_rule_table
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    ("allow", "test", "/"),
    ("block", "Site.test", "/en/"),
    ("allow", "www.site.test", "/en/"),
    ("allow", "tie.invalid", "/x"),
    ("block", "tie.invalid", "/x"),
    ("allow", "a.b.invalid", "/"),
    ("block", "b.invalid", "/zz"),
    ("block", "bare.invalid", None),
    ("block", None, "/"),
    ("perhaps", "invalid", "/"),
]
# Maps each URL to its expected (host, path, rule, verdict).
EXPECTED_RESULT_BY_URL = {
    "https://other.test/en/": ("other.test", "/en/", "test/", "allow"),
    "HTTP://M.SITE.test/en/A?b#c": ("m.site.test", "/en/A", "site.test/en/", "block"),
    "http://a.www.site.test/en/1": (
        "a.www.site.test",
        "/en/1",
        "www.site.test/en/",
        "allow",
    ),
    "http://site.test/EN/": ("site.test", "/EN/", "test/", "allow"),
    "http://site.test/en": ("site.test", "/en", "test/", "allow"),
    "http://mysite.test/en/": ("mysite.test", "/en/", "test/", "allow"),
    "http://site.test?/en/": ("site.test", "", None, "allow"),
    "http://site.test:80/en/": ("site.test:80", "/en/", None, "allow"),
    "http://tie.invalid/xy": ("tie.invalid", "/xy", "tie.invalid/x", "block"),
    "http://a.b.invalid/zz": ("a.b.invalid", "/zz", "a.b.invalid/", "allow"),
    "x://bare.invalid": ("bare.invalid", "", "bare.invalid", "block"),
    "http://É.invalid/a\nb://c": ("É.invalid", "/a\nb://c", None, "allow"),
    "https://www.spam.invalid/offer/?utm_source=x": (
        "www.spam.invalid",
        "/offer/",
        None,
        "block",
    ),
    "https://spam.invalid/offer/2": ("spam.invalid", "/offer/2", None, "allow"),
    f"http://{'a.' * 50_000}site.test/en/": (
        f"{'a.' * 50_000}site.test",
        "/en/",
        "site.test/en/",
        "block",
    ),
    "site.test/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def keys(spark, start, end):
    return spark.range(start, end).select(
        F.format_string("host.invalid/%d", "id").alias("key")
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_bytes
):
    bloom = build_bloom_filter(keys(spark, 0, 20_000))
    assert (
        probe_bloom_filter(keys(spark, 0, 20_000), bloom, broadcast_bytes).count()
        == 20_000
    )
    assert (
        0
        < probe_bloom_filter(
            keys(spark, 20_000, 120_000), bloom, broadcast_bytes
        ).count()
        < 250
    )


@pytest.mark.usefixtures("small_groups")
def test_exact_join_removes_false_positives_of_saturated_bloom_filter(spark):
    path_ids = [*range(3000), *[7] * 1500]
    pages = create_dataframe(
        spark,
        [
            (page_id, f"http://host.invalid/{path_id}")
            for page_id, path_id in enumerate(path_ids)
        ],
        PAGES_SCHEMA,
    )
    result_df = filter_urls(
        pages,
        create_rule_table(spark, []),
        pages.filter("page_id < 1000"),
        bits_per_key=1,
    )
    expected_blocked = [
        (page_id,) for page_id, path_id in enumerate(path_ids) if path_id < 1000
    ]
    assert (
        collect_sorted_rows(result_df.filter("verdict = 'block'"), "page_id")
        == expected_blocked
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_rules_override_blocklist_and_edge_case_rows_are_preserved(spark):
    urls = list(EXPECTED_RESULT_BY_URL)
    rows = [*enumerate(urls), (1, urls[1]), (1, urls[0]), (None, urls[1])]
    blocklist = create_dataframe(
        spark,
        [("http://spam.invalid/offer",)] * 2 + [(urls[0],), (None,), ("",)],
        "url string",
    )
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA), "host", "key", "verdict", "page"
    )
    result_rows = filter_urls(
        pages, create_rule_table(spark, RULES), blocklist
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert (row.host, row.path, row.rule, row.verdict) == EXPECTED_RESULT_BY_URL[
            row.url
        ]
        assert row.listed == (row.url in (urls[0], urls[12]))


def test_canonicalize_url(spark):
    canonical_by_url = {
        "https://User:pw@WWW.Site.test.:443/A/?b=2&utm_medium=x&a=1&&ref#top": "site.test/A?a=1&b=2",
        "http://site.test": "site.test",
        "http://site.test/#a?b": "site.test",
        "http://site.test:8080/?reference=1": "site.test:8080?reference=1",
        "file:///etc": None,
    }
    urls = create_dataframe(spark, [(url,) for url in canonical_by_url], "url string")
    assert (
        dict(collect_sorted_rows(urls, "url", canonicalize_url("url")))
        == canonical_by_url
    )


def test_empty_input(spark):
    empty_df = create_dataframe(spark, [], PAGES_SCHEMA)
    assert (
        filter_urls(empty_df, create_rule_table(spark, RULES), empty_df).collect() == []
    )
