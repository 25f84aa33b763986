import re

from tablesync.llm.queries import BLOCKED_HOST_WORDS, SITE_RULES, url_verdicts
from tablesync.llm.urls import RULE_SCHEMA, index_rules, classify_urls
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import read_table_rows, with_clashing_columns


def create_urls_df(spark, urls):
    return create_metadata_df(spark, [(url,) for url in urls], "url string")


def create_rules_df(spark, rules):
    return create_metadata_df(spark, rules, RULE_SCHEMA)


def test_url_report_matches_brute_force_for_site_rules_and_blocked_words(
    spark, folder, tmp_path
):
    hosts = "ads.a.com roads.a.com my-casino.org a.b-spam-c.io a.xxx poker-x.org pokers.io ads.example.net".split()
    extra_pages = [(-i, f"http://{host}/en/") for i, host in enumerate(hosts, 1)]
    pages = [*read_table_rows(folder, "pages", "page_id", "url"), *extra_pages]
    expected = []
    create_metadata_df(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for page_id, url in pages:
        host, path, rule, verdict = brute_force.match_site_rule(url, SITE_RULES)
        blocked_words = set(re.split("[.-]", host)[:-1]).intersection(
            BLOCKED_HOST_WORDS
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict or ("block" if blocked_words else "allow"),
            )
        )
    assert sum(row[3:] == (None, "block") for row in expected[-len(extra_pages) :]) == 4
    assert_same_rows(url_verdicts(spark, str(tmp_path)).drop("host_pattern"), expected)


def test_overwrites_existing_output_columns(spark):
    output_columns = ["host", "path", "rule", "priority", "verdict"]
    pages_df = create_urls_df(spark, ["http://a.net/x"]).selectExpr(
        "url", *(f"'mine' AS {name}" for name in output_columns)
    )
    classified_df = classify_urls(pages_df, create_rules_df(spark, SITE_RULES))
    assert classified_df.columns == ["url", *output_columns]
    assert_same_rows(
        classified_df.drop("url"), [("a.net", "/x", "net/", None, "block")]
    )


def test_handles_edge_case_urls_duplicate_rows_and_clashing_columns(spark):
    urls = """
        example.net/en/ http://net http://net/ http://a.net?x=/ http://a.net:80/ HTTP://WWW.Example.NET/en/x#/y
        http://example.net/EN/ http://example.net/en http://notexample.net/en/ http://internet/ http://net.com/net/
        http://a.com/example.com/de/ x?u=http://a.org/fr/://b ://.net/ http:///fr/ http://É.org/fr/é http://net/
    """.split() + [
        None,
        "",
        "http://a\n.net/\n",
        "http://a.net\n",
        "http://example.com/de/" + "x/" * 100_000,
    ]
    rules_df = create_rules_df(
        spark, [*SITE_RULES, *SITE_RULES, (None, "/", "block"), ("com", "/", None)]
    )
    classified_df = classify_urls(
        with_clashing_columns(create_urls_df(spark, urls)),
        with_clashing_columns(rules_df),
        default="open",
    )
    expected = [
        (*result[:3], result[3] or "open")
        for result in (brute_force.match_site_rule(url, SITE_RULES) for url in urls)
    ]
    assert_same_rows(
        classified_df.filter("address = winner").select(
            "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_wildcards_priorities_and_ties(spark):
    rules = [
        ("*track*", None, "block", 0),
        ("*", "/*/banner_*.gif", "block", 0),
        ("good.org", "", "allow", 1),
        ("tie.org", "/a+b", "allow", 0),
        ("tie.org", "/a+b", "block", 0),
    ]
    expected = {
        "http://a.mytracker.com": "block",
        "http://a.com/tracker": "open",
        "http://a.com/x/y/banner_7.gif?z": "block",
        "http://a.com/x/banner_7xgif": "open",
        "http://tracker.good.org/x/banner_.gif": "allow",
        "http://good.organic/": "open",
        "http://tie.org/a+bc": "block",
        "http://tie.org/aab": "open",
    }
    classified_df = classify_urls(
        create_urls_df(spark, expected), create_rules_df(spark, rules), default="open"
    )
    assert_same_rows(classified_df.select("url", "verdict"), expected.items())


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_metadata_df(
        spark, [("com",)] * 3 + [("example",)] * 2 + [("de",)], "token string"
    )
    rules = [
        ("example.com", "/de/", "block"),
        ("example.com", "/de", "block"),
        ("*x*", "/", "block"),
    ]
    index_df = index_rules(create_rules_df(spark, rules), tokens_df).select(
        "rule", "token"
    )
    assert_same_rows(
        index_df,
        [("example.com/de/", "de"), ("example.com/de", "example"), ("*x*/", "")],
    )


def test_handles_empty_tables(spark):
    assert (
        classify_urls(
            create_urls_df(spark, []), create_rules_df(spark, SITE_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_urls_df(spark, ["http://a.net/"]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
