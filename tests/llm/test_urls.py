"""Tests for URL rules against reference SQL, and for URL template trees on synthetic sites."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.llm.queries import url_verdicts
from musterbook.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    filter_urls,
    is_junk_page,
)
from tests.comparison import assert_matches_sql, collect_by_key, collect_sorted_rows
from tests.llm.samples import (
    write_tables,
    generate_text,
    load_llm_sql,
    read_test_table,
    with_conflicting_columns,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "://",
    "HTTP://WWW.Example.NET/en/1",
    "https://example.net/EN/1",
    "https://example.net",
    "https://example.net?x=/en/",
    "https://notexample.net/en/1",
    "https://internet/1",
    "https://net/",
    "https://example.net:8080/en/",
    "https://É.example.com/de/#a?b",
    "https://example.org/fr?go=https://example.net/",
    "https://example.com/" + "deep/" * 5000,
]


def make_labelled_pages(spark, rows):
    return spark.createDataFrame(
        [(url, f"https://{url}", is_bad) for url, is_bad in rows],
        "page_id string, url string, bad boolean",
    )


def test_url_rules_match_reference_sql(spark, tmp_path):
    pages = read_test_table("pages")
    edge_cases = pa.Table.from_pylist(
        [{"page_id": -i, "url": url} for i, url in enumerate(EDGE_CASE_URLS, 1)],
        pages.schema,
    )
    data_dir = write_tables(tmp_path, pages=pa.concat_tables([pages, edge_cases]))

    result = url_verdicts(spark, data_dir)

    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    assert_matches_sql(
        result.select("page_id", "host", "path", "rule", rule_verdict),
        data_dir,
        load_llm_sql("url_rules"),
    )
    assert collect_sorted_rows(result.select("verdict").distinct()) == [
        (ALLOW,),
        (BLOCK,),
    ]


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    def make_branch_rows(prefix, count, is_bad):
        return [
            (f"{prefix}/{generate_text(seed, 3).replace(' ', '-')}", is_bad)
            for seed in range(count)
        ]

    rows = [
        *make_branch_rows("a.com/ads", 8, True),
        *make_branch_rows("a.com/promo", 8, True),
        *make_branch_rows("b.com/ads", 8, True),
    ]
    rows += [
        *make_branch_rows("a.com/news", 60, False),
        *make_branch_rows("a.com/sport", 60, False),
    ]
    rows += [(f"a.com/forum/{number}.html", number % 2 == 0) for number in range(20)]
    unlabelled = [
        "a.com/ads/new",
        "a.com/ads/ours",
        "a.com/news/new",
        "a.com/forum/99.html",
        "b.com/ads/new",
        "c.com/ads/x",
    ]
    pages = make_labelled_pages(spark, [*rows, *((url, None) for url in unlabelled)])

    result = filter_urls(
        pages,
        [Rule(ALLOW, "a.com", "/ads/ours")],
        F.col("bad"),
        TreeSettings(reject_purity=0.75),
    )

    actual = collect_by_key(result, "page_id", "template", "verdict", "purity")
    assert [actual[url][:2] for url in unlabelled] == [
        ("/{ads..promo}/*", BLOCK),
        ("/{ads..promo}/*", ALLOW),
        ("/{news..sport}/*", ALLOW),
        ("/forum/*.html", ALLOW),
        ("/ads/*", ALLOW),
        ("/*/*", ALLOW),
    ]
    assert actual["b.com/ads/new"][2] == pytest.approx((8 + 4 * 34 / 165) / (8 + 4))


@pytest.mark.parametrize(
    "trunk", ["/a/b/c/d/e", "/deep" * 2000], ids=["five", "thousands"]
)
def test_blocks_bad_branch_and_allows_siblings_at_any_depth(spark, trunk):
    slugs = [generate_text(seed, 3).replace(" ", "-") for seed in range(60)]
    rows = [(f"a.com{trunk}/ads/{slug}", True) for slug in slugs[:20]]
    rows += [(f"a.com{trunk}/news/{slug}", False) for slug in slugs]
    unlabelled = [
        f"a.com{trunk}/{suffix}" for suffix in ("ads/new", "news/new", "other/x/y")
    ]
    pages = make_labelled_pages(spark, [*rows, *((url, None) for url in unlabelled)])

    actual = collect_by_key(
        filter_urls(pages, [], F.col("bad")), "page_id", "template", "verdict"
    )

    expected = [
        (f"{trunk}/ads/*", BLOCK),
        (f"{trunk}/news/*", ALLOW),
        (f"{trunk}/*/*/*", ALLOW),
    ]
    assert [actual[url] for url in unlabelled] == expected


def test_assigns_verdicts_to_duplicate_and_null_id_pages(spark):
    rows = [
        (1, "https://a.com/x"),
        (1, "https://a.com/x"),
        (None, "https://b.a.com/x"),
        (2, None),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    tied_rules = [Rule(BLOCK, "a.com", "/x"), Rule(ALLOW, "b.a.com", "")]

    assert collect_sorted_rows(
        filter_urls(pages, tied_rules), "page_id", "rule", "verdict"
    ) == [
        (None, "a.com/x", BLOCK),
        *[(1, "a.com/x", BLOCK)] * 2,
        (2, None, ALLOW),
    ]


def test_junk_detection_uses_visible_text(spark):
    text = generate_text(1, 60)
    pages = [
        f"<p>{text} &amp; more</p><style>{'#a>b{}' * 50}</style>",
        f"<script>{text}",
        text.replace(" ", " | "),
        None,
    ]

    result = spark.createDataFrame(
        list(enumerate(pages)), "id int, html string"
    ).withColumn("junk", is_junk_page(F.col("html")))

    assert collect_by_key(result, "id", "junk") == {0: False, 1: True, 2: True, 3: None}
