import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm.exact_duplicates import ExactDuplicates
from tests.llm.corpus import generate_text, table, with_clashing_columns

LONG = generate_text(0, 100_000)
ROWS = [
    (1, "Same Text"),
    (2, "Äpfel"),
    (3, None),
    (4, LONG + " a"),
    (20, "twice"),
    (None, "same text"),
    *[(100 + n, "a hot text" if n % 3 else f"single {n}") for n in range(300)],
    (5, "sAME tEXT"),
    (6, "äPFEL"),
    (7, ""),
    (8, LONG + " b"),
    (9, LONG.upper() + " A"),
    (10, "same text "),
    (20, "twice"),
    (20, "same id"),
    (None, "no id"),
]


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


def test_groups_match_brute_force(spark):
    actual = ExactDuplicates().groups(table(spark, ROWS).repartition(5)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_exact_duplicates(ROWS))


@pytest.mark.parametrize("salted_share", [0.0, 1.0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, salted_share):
    deduplicator = ExactDuplicates(
        digest=lambda content: F.length(content) % 2, salts=2, salted_share=salted_share
    )
    actual = deduplicator.groups(table(spark, ROWS).repartition(5)).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        row[:4] for row in brute_force_exact_duplicates(ROWS)
    )


def test_drop_keeps_one_full_row_per_group_despite_column_name_collisions(spark):
    docs_df = with_clashing_columns(
        table(spark, ROWS), "document", "digest", "kept", "a.b"
    )
    deduplicated_df = ExactDuplicates().drop(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and {row[3:] for row in rows} == {
        ("mine",) * 4
    }
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in brute_force_exact_duplicates(ROWS) if row[3]
    )
    assert {row[:2] for row in rows} <= set(ROWS)


def test_empty_input_returns_no_groups(spark):
    assert ExactDuplicates().groups(table(spark, [])).collect() == []
