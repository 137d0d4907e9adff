from pyspark.sql import functions as F

from deedmark.llm.url_filter import BlockList, UrlRule, canonical_url, filter_urls
from tests.llm.corpora import uses_python

# All URLs are synthetic.
RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/e"),
    UrlRule("block", "com", "/de/"),
)


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.COM.:443/a/./x/..//B/?z=1&utm_source=feed&a=2#top": "example.com/a/B?a=2&z=1",
        "example.com/a/B?a=2&z=1": "example.com/a/B?a=2&z=1",
        "http://example.com:8080/?gclid=1": "example.com:8080",
        "http://example.com#a?b": "example.com",
        "": "",
        None: None,
    }
    assert (
        dict(
            make_pages_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "p" * 100_000
    cases = [
        (
            "http://Blog.Example.ORG/es/1?x#y",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://a.example.org/es/1",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/listed", "example.org", "/listed", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "https://www.example.net/listed/",
            "www.example.net",
            "/listed/",
            None,
            "block",
        ),
        (
            "https://www.example.net/listed/",
            "www.example.net",
            "/listed/",
            None,
            "block",
        ),
        ("a://Ü.COM/de/\n://b/", "Ü.com", "/de/\n://b/", "com/de/", "block"),
        (f"http://example.net{long_path}", "example.net", long_path, None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist_df = make_pages_df(
        spark,
        ["example.net/listed", "example.net/listed", "example.org/listed", "", None],
    )
    pages = make_pages_df(spark, [case[0] for case in cases]).withColumns(
        {"bits": F.lit(1), "verdict": F.lit(2)}
    )
    result_df = filter_urls(pages, BlockList.of(blocklist_df), RULES)
    assert [
        *map(
            tuple,
            result_df.orderBy("page_id")
            .select("url", "host", "path", "rule", "verdict")
            .collect(),
        )
    ] == cases
    assert result_df.first().bits == 1
    assert not uses_python(result_df)


def test_exact_join_removes_bloom_filter_false_positives(spark):
    pages = spark.range(20_000).select(
        "id", F.format_string("example.net/%d", "id").alias("url")
    )
    blocklist_df = pages.filter("id < 2000")
    canonical_df = pages.withColumn("canonical_url", F.col("url"))
    default_filter = BlockList.of(blocklist_df)
    undersized_filter = BlockList.of(blocklist_df, bits_per_url=3)
    assert (
        2_000
        <= default_filter.screen(canonical_df, "possible").filter("possible").count()
        < 2_060
    )
    assert (
        undersized_filter.screen(canonical_df, "possible").filter("possible").count()
        > 8_000
    )
    blocked_df = filter_urls(pages, undersized_filter).filter("verdict = 'block'")
    assert sorted(row.id for row in blocked_df.collect()) == list(range(2_000))


def test_empty_tables(spark):
    empty_df = make_pages_df(spark, [])
    page_df = make_pages_df(spark, ["http://example.net/"])
    assert filter_urls(page_df, BlockList.of(empty_df)).first().verdict == "allow"
    assert filter_urls(empty_df, BlockList.of(page_df), RULES).isEmpty()
