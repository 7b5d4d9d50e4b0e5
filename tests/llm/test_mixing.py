from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.mixing import SourceMix, cyclic_weights, allocate_budget
from tests.llm.corpus import generate_text, table, with_clashing_columns, split_words
from tests.support import executed_plan

MIX = SourceMix(cyclic_weights(5, 2, 1), budgets=(0.1, 0.5, 1.0))
ROWS = [
    *[
        (n, generate_text(n, 1 + n % 30), ["hot", "hot", "Zed", "é", None][n % 5])
        for n in range(6_000)
    ],
    *[
        (None, generate_text("no id"), "small"),
        (7000, None, "blank"),
        (7001, "", "blank"),
        (7002, generate_text(0, 50_000), "long"),
    ],
    *[(7003, generate_text("twice"), "small")] * 2,
]


def find_capped_sources(sizes, weights, budget):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining_budget, total_weight = budget - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


@given(
    st.lists(st.tuples(st.integers(0, 100), st.integers(1, 9)), max_size=7),
    st.fractions(0, 1_000),
)
def test_allocate_budget_matches_iterative_redistribution(sources, budget):
    sizes, weights = (
        {str(n): source[field_index] for n, source in enumerate(sources)}
        for field_index in (0, 1)
    )
    assert allocate_budget(sizes, weights, budget, 3) == find_capped_sources(
        sizes, weights, budget
    )


@pytest.fixture(scope="module")
def allotted(spark):
    return MIX.allot(
        with_clashing_columns(table(spark, ROWS), "size", "plan", "draw")
    ).collect()


def test_source_word_counts_are_within_half_a_document_of_targets(allotted):
    rows_by_source = defaultdict(list)
    for row in allotted:
        assert (row.size, row.plan, row.draw) == (
            len(split_words(row.text)),
            "mine",
            "mine",
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {"Zed": 5, "blank": 2, "hot": 1, "long": 5, "small": 2, "é": 1, None: 5}
    for budget_index, fraction in enumerate(MIX.budgets):
        for source, target in find_capped_sources(
            sizes, weights, fraction * sum(sizes.values())
        ).items():
            rows = rows_by_source[source]
            assert (rows[0].source_size, rows[0].targets[budget_index]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                abs(sum(row.size * row.copies[budget_index] for row in rows) - target)
                <= max(row.size for row in rows) / 2
            )


def test_mixes_are_nested_and_capped_at_three_epochs(allotted):
    assert len(allotted) == len(ROWS)
    assert all(row.copies == sorted(row.copies) for row in allotted)
    assert {row.copies[-1] for row in allotted} == {0, 1, 2, 3}


def test_take_matches_allocation_on_reordered_input_without_sort_or_hash_shuffle(
    spark, allotted
):
    docs_df = table(spark, ROWS[::-1])
    sampled_df = replace(MIX, budgets=(1.0,)).take(docs_df)
    assert Counter(map(tuple, sampled_df.collect())) == Counter(
        row[:3] for row in allotted for _ in range(row.copies[-1])
    )
    assert "Sort" not in executed_plan(
        sampled_df
    ) and "hashpartitioning" not in executed_plan(sampled_df)


def test_take_excludes_unweighted_sources_and_enforces_max_sources(spark):
    docs_df = table(spark, [(1, "a b", "wanted"), (2, "c d", "other")])
    assert [row.doc_id for row in SourceMix({"wanted": 1}).take(docs_df).collect()] == [
        1,
        1,
    ]
    with pytest.raises(ValueError, match="sources"):
        replace(MIX, max_sources=1).take(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert MIX.allot(table(spark, [])).collect() == []
