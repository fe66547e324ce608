"""Tests for URL rules against hand-written cases, brute-force matching and reference SQL. All hosts are fictitious."""

import random
import re

from tests.llm.support import assert_matches_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df, physical_plan
from voltscout.llm import jobs, jobs_sql, urls


def classify_pages(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", pages)
    )
    return urls.classify_urls(
        pages,
        create_df(spark, "host string, path string, verdict string", rules),
        **options,
    )


def test_verdicts_match_hand_written_cases(spark):
    long_path = "/es/" + "a/" * 200_000
    cases = {
        "HTTP://Blog.EXAMPLE.org/en/123?x=/es/": (
            "blog.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/#://b": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        f"a://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    assert_same_rows(
        classify_pages(spark, pages, jobs.URL_RULES),
        [(page_id, *cases[url]) for page_id, url in pages],
    )


def test_breaks_ties_and_ignores_invalid_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("B.test", None, "allow"),
        ("b.test", "", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("c.test", "/", None),
        ("c.test", "/", "maybe"),
        ("c.tes", "t/", "allow"),
    ]
    pages = list(enumerate(["x://a.test/xy", "x://b.test", "x://c.test/"]))
    classified_df = classify_pages(spark, pages, rules, default="block").select(
        "rule", "verdict"
    )
    assert_same_rows(
        classified_df, [("a.test/", "allow"), ("b.test", "block"), (None, "block")]
    )
    assert_same_rows(
        classify_pages(spark, pages, []).select("rule", "verdict"),
        [(None, "allow")] * 3,
    )


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    def generate_host_and_path(max_labels):
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(6)))

    rng = random.Random(0)
    rules = {generate_host_and_path(4): rng.choice(urls.VERDICTS) for _ in range(600)}
    pages = [generate_host_and_path(5) for _ in range(500)]
    expected = []
    for host, path in pages:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                0,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert_same_rows(
        classify_pages(
            spark,
            [(0, f"x://{host}{path}") for host, path in pages],
            rule_rows,
            prefix_bytes=1,
        ),
        expected,
    )


def test_job_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, empty_corpus_dir
):
    for input_dir in (corpus_dir, empty_corpus_dir):
        assert_matches_reference_sql(
            jobs.url_verdicts(spark, input_dir),
            input_dir,
            "pages",
            jobs_sql.URL_VERDICTS,
        )
    assert not re.search(
        "Python|Arrow|NestedLoop|html",
        physical_plan(jobs.url_verdicts(spark, corpus_dir)),
    )
