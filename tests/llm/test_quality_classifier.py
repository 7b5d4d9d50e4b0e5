import numpy as np
import pytest

from riskloom.llm.flat_trees import HistogramBoosting
from riskloom.llm.quality_classifier import fit_quality_classifier
from riskloom.sources.reports import create_small_dataframe
from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.support import executed_plan

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed, n_words=60):
    """Generate low-quality test text: symbol-heavy, uppercase or repetitive, depending on the seed."""
    words = generate_text(seed, n_words).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * (n_words // 2)),
    ][seed % 3]


@pytest.fixture(scope="module")
def training(spark):
    docs = [
        (n, generate_text(n, 20 + n) if n % 4 else generate_low_quality_text(n, 20 + n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    edge_case_docs = [(None, "no id"), (300, None), docs[1]]
    edge_case_labels = [(None, 1), (300, None), (999, 0), (2, 7), labels[1]]
    return table(spark, docs + edge_case_docs), create_small_dataframe(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_quality_classifier(*training)


def test_classifies_unseen_documents(spark, classifier):
    docs_df = table(
        spark,
        [
            (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
            for n in range(1000, 1100)
        ],
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in classifier.score(docs_df).collect()
    )
    filtered_df = classifier.keep_good(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == 50
        and "Exchange" not in executed_plan(filtered_df)
    )


def test_score_handles_edge_cases_and_does_not_truncate_long_text(spark, classifier):
    text_with_low_quality_tail = (
        f"{generate_text(1, 3_000)} {generate_low_quality_text(3, 200_000)}"
    )
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, generate_text(1)),
            (3, generate_text(1)),
            (None, generate_text(1)),
            (4, text_with_low_quality_tail),
        ],
    )
    scored_df = classifier.score(with_clashing_columns(docs_df, "score", "features"))
    null_row, empty_row, *duplicate_rows, long_row = scored_df.collect()
    assert scored_df.columns == [*docs_df.columns, "score", "features", "predicted"]
    assert (
        0 <= null_row.score == empty_row.score <= 1
        and len({row.score for row in duplicate_rows}) == 1
        and long_row.predicted == 0
    )


def test_capped_sample_preserves_class_prior_and_is_independent_of_partitioning(
    training,
):
    docs_df, labels_df = training
    trees, repartitioned_trees = (
        fit_quality_classifier(df, labels_df, max_rows_per_label=20).trees
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(
        trees.leaves, repartitioned_trees.leaves
    ) and trees.prior == pytest.approx(np.log(151 / 51))


def test_score_defaults_to_one_half_without_labels(spark):
    classifier = fit_quality_classifier(
        table(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert classifier.score(table(spark, [(1, "text")])).first().score == 0.5
    assert classifier.score(table(spark, [])).collect() == []


def test_vectorized_tree_traversal_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(600, 3)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(int)
    trees = HistogramBoosting(n_trees=30, depth=3).fit(
        features[:400], labels[:400], np.ones(400)
    )

    def traverse_tree(row, tree, node=0):
        if node >= 7:
            return trees.leaves[tree, node - 7]
        return traverse_tree(
            row,
            tree,
            2 * node
            + (
                2
                if row[trees.features[tree, node]] > trees.thresholds[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            trees.prior + sum(traverse_tree(row, tree) for tree in range(30))
            for row in features[400:]
        ]
    )
    assert trees.probabilities(features[400:]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert np.mean((margins > 0) == labels[400:]) > 0.95
