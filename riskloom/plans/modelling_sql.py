"""Brute-force DuckDB SQL reference implementations of the closed-form models, for small tables."""

from __future__ import annotations

from riskloom.plans.preparation_sql import application_imputation_ctes, standardize_sql
from riskloom.plans.profiling_sql import roc_auc_sql
from riskloom.plans.tables_sql import APPLICATIONS_WITHOUT_SENTINEL, format_and_join


def _scaled_inputs_ctes(folds_query: str) -> str:
    """Build the ``scaled`` CTE: features standardised per ``fold``, fit on the rows ``folds_query`` flags as ``fitted``."""
    inputs = "filled_numbers JOIN roles USING (side, sk_id_curr)"
    return f"""WITH {application_imputation_ctes(APPLICATIONS_WITHOUT_SENTINEL)}, roles AS ({folds_query}),
scaled AS MATERIALIZED ({standardize_sql(inputs, "fitted", "fold, column_name")})"""


_TRAIN_TEST_CTES = _scaled_inputs_ctes(
    "SELECT DISTINCT side, sk_id_curr, 0 AS fold, side = 'train' AS fitted FROM filled_numbers"
)
_THREE_FOLD_CTES = _scaled_inputs_ctes("""
SELECT 'train' AS side, sk_id_curr, fold::INT AS fold, fold != own_fold AS fitted
FROM (SELECT sk_id_curr, unnest(range(3)) AS fold,
             3 * (row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) - 1)
               // count(*) OVER (PARTITION BY target) AS own_fold
      FROM application_train)""")

_LOG_ODDS_CTES = """
classes AS (
  SELECT fold, column_name, target AS class, count(*) AS n, avg(value) AS mean, var_pop(value) + 1e-9 AS variance
  FROM scaled WHERE fitted GROUP BY ALL),
evidence AS (
  SELECT fold, sk_id_curr, target, column_name, sum((2 * class - 1) * ln(n)) AS prior,
         sum((1 - 2 * class) * (ln(variance) + pow(value - mean, 2) / variance) / 2) AS weight
  FROM scaled JOIN classes USING (fold, column_name) WHERE NOT fitted GROUP BY ALL),
log_odds AS (SELECT fold, sk_id_curr, target, max(prior) + sum(weight) AS value FROM evidence GROUP BY ALL)"""

_NEAREST_NEIGHBOUR_CTES = """
points AS MATERIALIZED (
  SELECT fold, fitted, sk_id_curr, target, list(value ORDER BY column_name) AS point FROM scaled GROUP BY ALL),
nearest AS (
  SELECT fold, asking.sk_id_curr, asking.target, known.sk_id_curr AS neighbour, known.target AS vote,
         list_distance(asking.point, known.point) AS distance,
         row_number() OVER (PARTITION BY fold, asking.sk_id_curr ORDER BY distance, neighbour) AS place
  FROM points asking JOIN points known USING (fold) WHERE known.fitted AND NOT asking.fitted
  QUALIFY place <= 9)"""

NAIVE_BAYES_SCORES = f"""{_TRAIN_TEST_CTES}, {_LOG_ODDS_CTES}
SELECT sk_id_curr, value AS log_odds, 1 / (1 + exp(least(-value, 700))) AS probability FROM log_odds"""

NAIVE_BAYES_CROSS_VALIDATION = f"""{_THREE_FOLD_CTES}, {_LOG_ODDS_CTES}
SELECT fold, n_positive + n_negative AS n_rows, n_positive, auc,
       avg(auc) OVER () AS mean_auc, stddev_pop(auc) OVER () AS std_auc
FROM ({roc_auc_sql("log_odds", "fold")})"""

NEIGHBOUR_SCORES = f"""{_TRAIN_TEST_CTES}, {_NEAREST_NEIGHBOUR_CTES}
SELECT sk_id_curr, list(neighbour ORDER BY place) AS neighbour_ids, max(distance) AS farthest_distance,
       avg(vote) AS probability
FROM nearest GROUP BY sk_id_curr"""

TUNE_NEIGHBOURS = f"""{_THREE_FOLD_CTES}, {_NEAREST_NEIGHBOUR_CTES},
shares AS (
  SELECT fold, target, place::INT AS k, avg(vote) OVER (PARTITION BY fold, sk_id_curr ORDER BY place) AS value
  FROM nearest),
trials AS (
  SELECT k, {format_and_join("max(auc) FILTER (fold = {0}) AS auc_{0}", range(3))}, avg(auc ORDER BY fold) AS mean_auc
  FROM ({roc_auc_sql("shares", "k, fold")}) WHERE k >= 2 GROUP BY k)
SELECT *, row_number() OVER (ORDER BY mean_auc DESC, k) = 1 AS is_best FROM trials"""
