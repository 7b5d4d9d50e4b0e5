import re
from collections import Counter, defaultdict

from riskloom.llm.line_dedup import CrossSiteLineDeduplicator
from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.support import executed_plan


def brute_force_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()].add(site)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def collect_cleaned_rows(df):
    return Counter(map(tuple, df.select("doc_id", "text", "n_removed_lines").collect()))


def test_edge_cases_match_brute_force_without_python_udfs(spark):
    rows = [
        *[
            (
                n,
                f"{generate_text(n)}\n\n on five sites\r\non four sites\n",
                f"site{n % 4}",
            )
            for n in range(400)
        ],
        (None, "on five sites", None),
        (
            500,
            "\n".join(f"line {n}" if n % 2 else "on five sites" for n in range(60_000)),
            "site0",
        ),
        *[(501, "on five sites\nOn Five Sites", "site1")] * 2,
        (501, "same id\non five sites", "site1"),
        (502, None, "site2"),
        (503, "", "site3"),
    ]
    result_df = CrossSiteLineDeduplicator().remove(
        with_clashing_columns(table(spark, rows), "line", "length", "n_removed_lines")
    )
    assert collect_cleaned_rows(result_df) == Counter(brute_force_line_dedup(rows, 5))
    assert result_df.select("line", "length").first() == ("mine", "mine")
    assert not re.search("Python|Pandas|InArrow", executed_plan(result_df))


def test_dedup_is_exact_near_threshold_with_low_precision_sketch(spark):
    site_counts = [3, 40, *range(190, 211), 600]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites} sites" for n_sites in site_counts if n < n_sites),
            f"site{n}",
        )
        for n in range(600)
    ]
    result_df = CrossSiteLineDeduplicator(min_sites=200, precision=7).remove(
        table(spark, rows)
    )
    assert collect_cleaned_rows(result_df) == Counter(brute_force_line_dedup(rows, 200))


def test_empty_input_returns_no_rows(spark):
    assert CrossSiteLineDeduplicator().remove(table(spark, [])).collect() == []
