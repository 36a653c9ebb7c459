import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.url_filter import apply_url_rules
from tallyhouse.operators.frames import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def run_url_filter(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_literal_df(spark, pages, PAGES), "path", "verdict"
    )
    return apply_url_rules(pages, create_literal_df(spark, rules, RULES), **options)


def brute_force_verdict(page_id, url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("rules_per_task", [1000, 3])
def test_url_filter_matches_brute_force(spark, rules_per_task):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "ab", "a-b", "b", "é", " "], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    pages = [
        (page_id, "http://" + "".join(generate_host_and_path()))
        for page_id in range(2000)
    ]
    expected = [brute_force_verdict(*page, rules) for page in pages]
    assert_same_rows(
        run_url_filter(spark, pages, rules, rules_per_task=rules_per_task), expected
    )


def test_handles_edge_case_urls_rules_and_rows(spark):
    rules = [
        ("ORG", "/", "allow"),
        ("example.org", "/a", "allow"),
        ("example.org", "/a", "block"),
        ("net", None, "allow"),
        (None, "/", "allow"),
        ("com", "/", None),
    ]
    long_path = "/a" + "b" * 200_000
    pages = [
        (1, None),
        (2, "example.org/a"),
        (3, "HTTP://WWW.ÉxAmple.ORG/A?x=http://b/c"),
        (4, "http://notexample.org/a"),
        (5, "http://example.org?/a"),
        (6, "http://a.net#/"),
        (6, "http://a.net#/"),
        (None, "http://a.com/"),
        (7, f"http://m.example.org{long_path}"),
    ]
    assert_same_rows(
        run_url_filter(spark, pages, rules, default_verdict="block"),
        [
            (1, "", "", None, "block"),
            (2, "", "", None, "block"),
            (3, "www.Éxample.org", "/A", "org/", "allow"),
            (4, "notexample.org", "/a", "org/", "allow"),
            (5, "example.org", "", None, "block"),
            (6, "a.net", "", "net", "allow"),
            (6, "a.net", "", "net", "allow"),
            (None, "a.com", "/", None, "block"),
            (7, "m.example.org", long_path, "example.org/a", "block"),
        ],
    )


def test_handles_empty_pages_or_rules(spark):
    assert collect_rows(run_url_filter(spark, [], [("org", "/", "block")])) == []
    assert collect_rows(run_url_filter(spark, [(1, "a://b/c")], [])) == [
        (1, "b", "/c", None, "allow")
    ]


def test_skewed_host_is_split_across_partitions_with_rules_applied_in_each(spark):
    pages = [(page_id, "http://busy.example.org/a") for page_id in range(4000)]
    verdicts_df = run_url_filter(spark, pages, [("org", "/", "block")])
    partition_counts = collect_rows(
        verdicts_df.groupBy(spark_partition_id(), "verdict").count()
    )
    assert all(
        verdict == "block" and count < 1000 for _, verdict, count in partition_counts
    )
