import random
import re

import pytest

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    lower_ascii,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan
from vialflow.llm.queries import URL_RULES, url_verdicts
from vialflow.llm.urls import apply_url_rules
from vialflow.runtime import create_literal_df

ADDED_COLUMNS = ["host", "path", "rule", "verdict"]


def run_url_rules(spark, pages, rules, **options):
    return apply_url_rules(
        add_conflicting_columns(
            create_literal_df(spark, pages, "page_id long, url string")
        ),
        create_literal_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def brute_force_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(h + p), verdict == "block", len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_parses_urls_and_matches_expected_rules(spark):
    # All URLs are synthetic.
    expected = {
        "https://WWW.Example.ORG/en/17?a=/es/": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
        ),
        "http://example.org/EN/1#x": ("example.org", "/EN/1", "org/"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None),
        "x://Ü.COM/de/y://z": ("Ü.com", "/de/y://z", "com/de/"),
        "example.com/de/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result_df = run_url_rules(spark, list(enumerate(expected)), URL_RULES).select(
        "url", *ADDED_COLUMNS[:3]
    )
    assert_rows(result_df, [(url, *parts) for url, parts in expected.items()])


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_with_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(4)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return "".join(rng.choices("/x1", k=rng.randint(0, max_length)))

    rules = [
        (random_host(3), f"/{random_path(3)}", rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    pages = [
        (n % 500 or None, f"http://{random_host(4)}/{random_path(5)}")
        for n in range(600)
    ]
    pages += [
        pages[0],
        pages[1],
        (1, None),
        (2, f"http://{'a.' * 9999}b/{'x' * 10**5}"),
    ]
    result_df = run_url_rules(spark, pages, rules, prefix_bytes=prefix_bytes)
    expected = [(*page, *brute_force_url_verdict(page[1], rules)) for page in pages]
    assert_rows(result_df.select("page_id", "url", *ADDED_COLUMNS), expected)


def test_handles_malformed_rules_and_empty_tables(spark):
    pages = [(1, "http://a.org"), (2, "http://b.net/x"), (3, None)]
    rules = [
        ("ORG", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("net", "/", None),
    ]
    rows = run_url_rules(spark, pages, rules, default="block").collect()
    assert {row.page_id: row.verdict for row in rows} == {
        1: "allow",
        2: "block",
        3: "block",
    }
    assert_other_columns_unchanged(rows, ADDED_COLUMNS)
    assert_rows(
        run_url_rules(spark, pages, []).select("rule", "verdict"), [(None, "allow")] * 3
    )
    assert run_url_rules(spark, [], rules).collect() == []


def test_page_bodies_are_not_read(spark, small_data):
    plan = get_physical_plan(url_verdicts(spark, small_data))
    assert not re.search("html|Cartesian|NestedLoop|Python", plan)
