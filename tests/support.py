"""Shared test helpers for comparing tables, running DuckDB SQL and generating synthetic data."""

import io
import math
from contextlib import redirect_stdout
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskloom.plans.presets import MODELS, Models
from riskloom.plans.tables import EXPORT_LINES, TABLE_SPECS

TABLES_ALLOWING_DUPLICATES = {
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
    "lineitem",
}
NULLABLE_KEYS = {
    ("bureau", "sk_id_curr"),
    ("installments_payments", "sk_id_prev"),
    ("orders", "o_custkey"),
}

# Smaller models for tests of options and reruns; each job is also tested once with its own settings.
QUICK_MODELS = Models(
    selection=replace(MODELS.selection, n_trees=48),
    selection_threshold=4,
    main=replace(MODELS.main, n_trees=48),
    deep=replace(MODELS.deep, n_trees=16),
    forest=replace(MODELS.forest, n_trees=20, max_depth=8),
    search_trials=3,
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def is_close(left, right, tolerance=1e-7) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def _sort_key(row):
    exact_values = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [round(value, 5) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two collections of rows match, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not is_close(a, b, tolerance)
        ]
        assert not mismatches, f"row {actual_row[:2]}: {str(mismatches)[:500]}"


def assert_matches_sql(df, sql: str, data_dir: str):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)

    def get_column_types(table):
        return [
            (field.name, str(getattr(field.type, "value_type", field.type)))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy each table into two shuffled part files, injecting duplicates, very large IDs, nulls and NaNs."""
    rng = np.random.default_rng(7)
    for name, spec in TABLE_SPECS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        columns = {}
        for field, values in zip(table.schema, table.columns):
            if field.name.startswith("sk_id_"):
                values = pc.add(values, 2**60)
            if name != EXPORT_LINES and (
                field.name not in spec.keys or (name, field.name) in NULLABLE_KEYS
            ):
                values = pc.if_else(rng.random(len(table)) < 0.03, None, values)
            if field.type == pa.float64():
                values = pc.if_else(rng.random(len(table)) < 0.02, math.nan, values)
            columns[field.name] = values
        shuffled = pa.table(columns).take(rng.permutation(len(table)))
        write_parts(
            output_dir / f"{name}.parquet",
            [shuffled.slice(0, len(table) // 2), shuffled.slice(len(table) // 2)],
        )
    return str(output_dir)


def write_parts(table_dir: Path, parts):
    """Append Parquet part files to a table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(
            part, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def make_learner_df(spark, features: np.ndarray, labels: np.ndarray, first_id: int = 0):
    """Build an (id, label, features) DataFrame from a feature matrix and its labels."""
    ids = np.arange(first_id, first_id + len(labels))
    return spark.createDataFrame(
        pa.table(
            {"id": ids, "label": labels.astype(np.int32), "features": features.tolist()}
        )
    )


def make_imbalanced_data(
    n_rows: int, n_features: int = 6, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate an imbalanced binary dataset whose label depends only on the first two features."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, n_features))
    log_odds = 2.0 * features[:, 0] - 1.5 * features[:, 1] - 2.5
    return features, (rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)


def collect_column_by_id(df, column: str) -> np.ndarray:
    """Collect a column into a NumPy array ordered by id."""
    return np.array(df.select("id", column).toArrow().sort_by("id")[column].to_pylist())


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def read_csv_parts(path) -> pd.DataFrame:
    """Read a directory of CSV part files, each with a header, into one pandas DataFrame."""
    parts = sorted(Path(str(path).removeprefix("file:")).glob("part-*"))
    return pd.concat(
        [pd.read_csv(part, float_precision="round_trip") for part in parts],
        ignore_index=True,
    )


def executed_plan(df) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def audit_trees(nodes, columns, labels: np.ndarray, learner) -> np.ndarray:
    """Verify a class-balanced model's row counts and leaf values tree by tree, and return its margins."""
    trees = {}
    for node in sorted(nodes):
        trees.setdefault(node.tree_no, []).append(node)
    assert list(trees) == list(range(1, len(trees) + 1))
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    margins = np.zeros(len(labels))
    for tree in trees.values():
        p = 1 / (1 + np.exp(-margins))
        node_masks = {1: np.ones(len(labels), bool)}
        for node in tree:
            mask = node_masks.pop(node.node_no)
            assert node.n_rows == mask.sum() > 0 and node.node_no < 2 ** (
                learner.max_depth + 1
            )
            if node.feature is not None:
                left_mask = np.asarray(columns[node.feature] <= node.threshold)
                node_masks |= {
                    2 * node.node_no: mask & left_mask,
                    2 * node.node_no + 1: mask & ~left_mask,
                }
                continue
            gradient = (weights * (p - labels))[mask].sum()
            hessian = (weights * p * (1 - p))[mask].sum()
            step = (
                np.sign(gradient)
                * max(abs(gradient) - learner.l1, 0)
                / (hessian + learner.l2)
            )
            assert math.isclose(
                node.leaf_value, -learner.learning_rate * step, abs_tol=1e-10
            )
            margins[mask] += node.leaf_value
        assert not node_masks
    if len(trees) != learner.n_trees:
        p = 1 / (1 + np.exp(-margins))

        def score_node(mask):
            thresholded_gradient = max(
                abs((weights * (p - labels))[mask].sum()) - learner.l1, 0
            )
            return thresholded_gradient**2 / (
                (weights * p * (1 - p))[mask].sum() + learner.l2
            )

        splits = {
            (node.feature, node.threshold) for node in nodes if node.feature is not None
        }
        split_masks = [
            np.asarray(columns[feature] <= threshold) for feature, threshold in splits
        ]
        assert len(trees) < learner.n_trees, "there are too many trees"
        assert all(
            score_node(s) + score_node(~s) <= score_node(s | ~s) + 1e-9
            for s in split_masks
        ), "boosting stopped while a split gains"
    return margins


def newton_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise log loss plus half the squared coefficients; return the coefficients, then the unpenalised intercept."""
    design = np.c_[features, np.ones(len(features))]
    penalty = np.diag([*[1.0] * features.shape[1], 0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return weights


def bayes_log_odds(
    features: np.ndarray, labels: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute reference Gaussian naive Bayes log odds for the query rows."""

    def log_likelihood(class_features):
        variance = class_features.var(axis=0) + 1e-9
        deviance_terms = (
            np.log(variance) + (queries - class_features.mean(axis=0)) ** 2 / variance
        )
        return np.log(len(class_features)) - deviance_terms.sum(axis=1) / 2

    return log_likelihood(features[labels == 1]) - log_likelihood(features[labels == 0])


def nearest(train_features: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's k nearest training rows, using brute-force search."""
    return np.array(
        [
            np.argsort(
                np.sqrt(((train_features - query) ** 2).sum(axis=1)), kind="stable"
            )[:k]
            for query in queries
        ]
    )
