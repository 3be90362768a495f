"""Tests for URL rules and their propagation to aliases. All URLs are synthetic."""

from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql.functions import col, lit

from cohortkit.llm import jobs, jobs_sql, urls
from cohortkit.llm.documents import create_literal_table
from cohortkit.llm.url_filter import apply_url_rules
from cohortkit.runtime import local_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "HTTP://WWW.Example.NET/en/x",
    ),
    *(
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://example.net:80/en/",
        "http://a.net.org/fr/?x",
    ),
    *(
        "http://example.com?/de/",
        "http://example.com#/de/",
        "x?u=ftp://example.com/de/\n1",
        "http://ÄB.org/fr/",
    ),
    *(
        "http://.net/",
        "http://example.net./",
        f"http://{'a.' * 50_000}net/{'b' * 100_000}",
    ),
]


def make_rules_df(spark, rules):
    return create_literal_table(spark, rules, ["host", "path", "verdict"])


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.page_verdicts(spark, sample_dir), jobs_sql.PAGE_VERDICTS_SQL, sample_dir
    )


@pytest.mark.parametrize("addresses", [[], EDGE_CASE_URLS * 2], ids=["empty", "odd"])
def test_edge_case_rows_match_reference_sql(spark, data, addresses, no_broadcasts):
    pages = [
        (i % 3 or None, url, [None, "", "<link " * 30_000][i % 3])
        for i, url in enumerate(addresses)
    ]
    data.add_rows("pages", PAGES_SCHEMA, pages)
    result = apply_url_rules(
        with_conflicting_columns(local_table(spark, pages, PAGES_SCHEMA)),
        make_rules_df(spark, jobs.URL_RULES),
    )
    assert_matches_sql(result, jobs_sql.PAGE_VERDICTS_SQL, data.path)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("bad.test", "/", "block"),
        ("good.test", None, "allow"),
        (None, "/", "block"),
        ("c.test", "/", "maybe"),
    ]
    rules += [("Tie.test", "/", "block"), ("tie.test", "/", "allow")]
    pages = [
        (1, "http://a.test/1", make_canonical_link("https://bad.test/x#top")),
        (2, "http://a.test/dir/2", "<META content='0; URL=../1' http-equiv=Refresh>"),
        (3, "https://short.test/3", None),
        (4, "http://good.test/4", make_canonical_link("//a.test/1")),
        (5, "http://b.test/5", make_canonical_link("http://good.test/4")),
        (6, "https://A.test/1#again", ""),
        (7, "http://c.test/7", make_canonical_link("http://good.test/other")),
        (
            8,
            "http://c.test/8",
            f"<!-- {make_canonical_link('http://bad.test/')} --><script>{make_canonical_link('//bad.test/')}</script>",
        ),
        (
            9,
            "http://a.test/1?page=2",
            '<link rel="stylesheet" href="http://bad.test/x">',
        ),
        (10, "http://tie.test/", None),
    ]
    redirects = local_table(
        spark,
        [("http://short.test/3", "http://a.test/dir/2"), (None, None)],
        "a string, b string",
    )
    result = apply_url_rules(
        local_table(spark, pages, PAGES_SCHEMA),
        make_rules_df(spark, rules),
        redirects=redirects,
    )
    expected = {page_id: (None, "block", "bad.test/x") for page_id in (1, 2, 3, 5, 6)}
    expected |= {page_id: (None, "allow", None) for page_id in (7, 8, 9)}
    expected |= {4: ("good.test", "allow", None), 10: ("tie.test/", "allow", None)}
    assert {row.page_id: row[3:] for row in result.collect()} == expected


def test_link_resolution_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    links = [
        "",
        *"g ./g g/ /g //g.test/ ?y g?y/../x #s . .. ../.. ../../../g g/../h".split(),
    ]
    result = local_table(
        spark, [[link] for link in [*links, "mailto:x"]], "link string"
    )
    result = dict(
        result.select("link", urls.resolve_link(col("link"), lit(base_url))).collect()
    )
    expected = {
        link: urldefrag(urljoin(base_url, link)).url.removeprefix("http")
        for link in links
    }
    assert result == expected | {"mailto:x": None}
