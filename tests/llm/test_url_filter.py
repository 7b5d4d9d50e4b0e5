import random
import re
from collections import Counter

import pytest

from riskloom.llm.url_filter import apply_url_rules, rule_table
from tests.llm.corpus import PAGES_SCHEMA, table, with_clashing_columns

# All URLs in this file are synthetic.


def brute_force_url_filter(page_id, url, rules, default_verdict):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return page_id, url, host, path, rule, verdict


def test_many_overlapping_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars):
        return "/" + "".join(rng.choices("a/!é", k=rng.randint(0, max_chars)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(3))
        for _ in range(400)
    ] + [("block", "b", "")]
    rows = [
        (
            n,
            (
                f"http://{generate_host(5)}{generate_path(6)}?q"
                if n % 3
                else "https://hot.a.b/a/a"
            ),
        )
        for n in range(3_000)
    ]
    actual = apply_url_rules(
        table(spark, rows, PAGES_SCHEMA), rule_table(spark, rules)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_url_filter(*row, rules, "allow") for row in rows
    )


def test_handles_edge_case_urls_and_invalid_rules(spark):
    rules = [
        ("allow", "test", "/"),
        ("allow", "site.test", "/tie"),
        ("block", "site.test", "/tie"),
        ("allow", "site.test", "/" + "x" * 5_000),
    ]
    invalid_rules = [
        (None, "test", "/a"),
        ("maybe", "test", "/a"),
        ("block", None, None),
        ("block", "test", "/a#"),
    ]
    urls = [
        *[
            None,
            "",
            "site.test/tie",
            "://",
            "http://site.test",
            "http://site.test?/tie",
            "http://site.test:80/tie",
        ],
        *[
            "HTTP://WWW.SITE.TEST/tied#x",
            "http://website.test/tie",
            "http://É.test/a?u=http://other.example/",
        ],
        *[
            "http://site.test/TIE",
            "http://site.test/" + "x" * 200_000,
            "http://site.test/" + "x" * 4_999,
        ],
    ]
    rows = [*enumerate(urls), (None, urls[7]), (None, urls[7]), (0, None), (0, urls[8])]
    pages_df = with_clashing_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "key", "verdict"
    )
    actual = apply_url_rules(
        pages_df, rule_table(spark, rules + invalid_rules), default="block"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_url_filter(*row, rules, "block") for row in rows
    )


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    page_df = table(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    assert apply_url_rules(page_df, rule_table(spark, [])).first()[-2:] == (
        None,
        "allow",
    )
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), rule_table(spark, [("block", "test", "/")])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), rule_table(spark, []), default="skip"
        )
