"""DuckDB SQL equivalents of the history rollups."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.plans.tables_sql import (
    APPLICATIONS,
    get_columns,
    format_and_join,
    get_measure_columns,
    union_all,
    nan_to_null_sql,
)

_NUMERIC_AGGREGATES = {
    "min": "min({0})",
    "max": "max({0})",
    "mean": "avg({0})",
    "sum": "coalesce(sum({0}), 0)",
    "std": "stddev_samp({0})",
    "p25": "quantile_cont({0}, 0.25)",
    "p75": "quantile_cont({0}, 0.75)",
}
_CATEGORICAL_AGGREGATES = {"count": "count({0})", "nunique": "count(DISTINCT {0})"}


def _build_aggregates(
    prefix: str, numeric_columns: Iterable[str], categorical_columns: Iterable[str]
) -> dict[str, str]:
    finite_template = "if(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL)"
    numeric_aggregates = {
        f"{prefix}_{c}_{name}": sql.format(finite_template.format(c))
        for c in numeric_columns
        for name, sql in _NUMERIC_AGGREGATES.items()
    }
    return numeric_aggregates | {
        f"{prefix}_{c}_{name}": sql.format(c)
        for c in categorical_columns
        for name, sql in _CATEGORICAL_AGGREGATES.items()
    }


def _standard_aggregates(
    table: str, prefix: str, child_columns: Iterable[str] = ()
) -> dict[str, str]:
    return _build_aggregates(
        prefix,
        [*get_measure_columns(table), *child_columns],
        get_columns(table, "string"),
    )


def _group_by_sql(source: str, key: str, aggregates: dict[str, str]) -> str:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    return f"SELECT {key}, {select_list} FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}"


def _array_sql(columns: Iterable[str]) -> str:
    return f"[{format_and_join('{0}::DOUBLE', sorted(columns))}]"


_PAYMENTS = f"""(
SELECT *,
       days_instalment - days_entry_payment AS overdue_days,
       amt_payment / nullif(amt_instalment, 0) AS payment_ratio,
       if(overdue_days > 0, 1, 0) AS is_overdue,
       if(overdue_days < 0, 1, 0) AS is_late
FROM {nan_to_null_sql("installments_payments")})"""

_BEHAVIOUR_AGGREGATES = {
    **{
        f"installments_overdue_days_{s}": _NUMERIC_AGGREGATES[s].format("overdue_days")
        for s in ("max", "mean", "sum", "std")
    },
    **{
        f"installments_payment_ratio_{s}": _NUMERIC_AGGREGATES[s].format(
            "payment_ratio"
        )
        for s in ("min", "mean", "sum")
    },
    "installments_is_overdue_sum": "sum(is_overdue)::BIGINT",
    "installments_is_overdue_mean": "avg(is_overdue)",
    "installments_is_overdue_count": "count(*)",
}
_BUREAU_BALANCE_AGGREGATES = _standard_aggregates("bureau_balance", "bureau_balance")
_POS_CASH_AGGREGATES = _standard_aggregates("pos_cash_balance", "pos_cash_balance")
_CREDIT_CARD_AGGREGATES = _standard_aggregates(
    "credit_card_balance", "credit_card_balance"
)
_INSTALLMENT_AGGREGATES = (
    _standard_aggregates("installments_payments", "installments")
    | _BEHAVIOUR_AGGREGATES
)
_BUREAU_AGGREGATES = _standard_aggregates(
    "bureau", "bureau", _BUREAU_BALANCE_AGGREGATES
)
_PREVIOUS_AGGREGATES = _standard_aggregates(
    "previous_application",
    "previous",
    [*_POS_CASH_AGGREGATES, *_INSTALLMENT_AGGREGATES, *_CREDIT_CARD_AGGREGATES],
)

BUREAU_BALANCE_ROLLUP = _group_by_sql(
    "bureau_balance", "sk_id_bureau", _BUREAU_BALANCE_AGGREGATES
)
POS_CASH_ROLLUP = _group_by_sql("pos_cash_balance", "sk_id_prev", _POS_CASH_AGGREGATES)
CREDIT_CARD_ROLLUP = _group_by_sql(
    "credit_card_balance", "sk_id_prev", _CREDIT_CARD_AGGREGATES
)
INSTALLMENTS_ROLLUP = _group_by_sql(_PAYMENTS, "sk_id_prev", _INSTALLMENT_AGGREGATES)
COUNT_ONLY_ROLLUP = _group_by_sql(
    _PAYMENTS,
    "sk_id_prev",
    _build_aggregates("installments", [], get_measure_columns("installments_payments")),
)

PAYMENT_FLAGS = f"""
SELECT sk_id_prev, num_instalment_number, overdue_days, payment_ratio, is_overdue, is_late FROM {_PAYMENTS}"""

_BUREAU_JOINED = f"bureau LEFT JOIN ({BUREAU_BALANCE_ROLLUP}) USING (sk_id_bureau)"
_PREVIOUS_JOINED = f"""{nan_to_null_sql("previous_application")}
LEFT JOIN ({POS_CASH_ROLLUP}) USING (sk_id_prev)
LEFT JOIN ({INSTALLMENTS_ROLLUP}) USING (sk_id_prev)
LEFT JOIN ({CREDIT_CARD_ROLLUP}) USING (sk_id_prev)"""
_BUREAU_ROLLUP_UNPACKED = _group_by_sql(
    _BUREAU_JOINED, "sk_id_curr", _BUREAU_AGGREGATES
)
_PREVIOUS_ROLLUP_UNPACKED = _group_by_sql(
    _PREVIOUS_JOINED, "sk_id_curr", _PREVIOUS_AGGREGATES
)

BUREAU_ROLLUP = f"SELECT sk_id_curr, {_array_sql(_BUREAU_AGGREGATES)} AS bureau_summary FROM ({_BUREAU_ROLLUP_UNPACKED})"
PREVIOUS_ROLLUP = f"SELECT sk_id_curr, {_array_sql(_PREVIOUS_AGGREGATES)} AS previous_summary FROM ({_PREVIOUS_ROLLUP_UNPACKED})"

PREVIOUS_LOANS_ENRICHED = f"""
SELECT {", ".join(get_columns("previous_application"))},
       {_array_sql(_POS_CASH_AGGREGATES)} AS pos_cash_summary,
       {_array_sql(_INSTALLMENT_AGGREGATES)} AS installments_summary,
       {_array_sql(_CREDIT_CARD_AGGREGATES)} AS credit_card_summary
FROM {_PREVIOUS_JOINED}"""

HISTORY_COLUMNS = [*_BUREAU_AGGREGATES, *_PREVIOUS_AGGREGATES]
FLAT_APPLICATIONS = f"""(
SELECT * FROM {APPLICATIONS}
LEFT JOIN ({_BUREAU_ROLLUP_UNPACKED}) USING (sk_id_curr)
LEFT JOIN ({_PREVIOUS_ROLLUP_UNPACKED}) USING (sk_id_curr))"""

APPLICANT_HISTORY_TABLE = f"""
SELECT * EXCLUDE ({", ".join(HISTORY_COLUMNS)}),
       {_array_sql(_BUREAU_AGGREGATES)} AS bureau_summary,
       {_array_sql(_PREVIOUS_AGGREGATES)} AS previous_summary
FROM {FLAT_APPLICATIONS}"""

LATE_PAYMENT_BEHAVIOUR = f"""
WITH loans AS (
  SELECT sk_id_prev, count(*) AS payments, sum(is_late) AS late,
         max(-overdue_days) AS worst, avg(-overdue_days) AS usual
  FROM {_PAYMENTS} GROUP BY sk_id_prev)
SELECT sk_id_curr, count(*) AS n_loans, sum(payments)::BIGINT AS n_payments, sum(late)::BIGINT AS n_late,
       max(worst) AS days_late_max, avg(usual) AS days_late_mean,
       avg(late / payments) AS late_share_mean, max(late / payments) AS late_share_max
FROM loans JOIN previous_application USING (sk_id_prev) GROUP BY sk_id_curr"""

_ROBUST_AGGREGATES = {
    "p50": "quantile_cont({0}, 0.5)",
    "p90": "quantile_cont({0}, 0.9)",
    "iqr": "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)",
    "mad": "mad({0})",
}
CUSTOM_STATISTICS_ROLLUP = _group_by_sql(
    nan_to_null_sql("credit_card_balance"),
    "sk_id_prev",
    {
        f"credit_card_balance_{column}_{name}": sql.format(column)
        for column in ("amt_balance", "amt_drawings_current")
        for name, sql in _ROBUST_AGGREGATES.items()
    },
)

_LINEITEM_AGGREGATES = _build_aggregates(
    "lineitem", ["l_quantity", "l_extendedprice"], ["l_returnflag"]
)
_ORDER_AGGREGATES = _build_aggregates(
    "orders", [*_LINEITEM_AGGREGATES, "o_totalprice"], ["o_orderpriority"]
)
CUSTOMER_ORDER_ROLLUP = f"""
WITH items AS ({_group_by_sql("lineitem", "l_orderkey", _LINEITEM_AGGREGATES)}),
     bought AS ({_group_by_sql("orders LEFT JOIN items ON l_orderkey = o_orderkey", "o_custkey", _ORDER_AGGREGATES)})
SELECT c_custkey, {_array_sql(_ORDER_AGGREGATES)} AS orders_summary FROM customer LEFT JOIN bought ON o_custkey = c_custkey"""

_FOREIGN_KEYS = (
    ("bureau", "sk_id_curr", APPLICATIONS),
    ("previous_application", "sk_id_curr", APPLICATIONS),
    ("bureau_balance", "sk_id_bureau", "bureau"),
    ("pos_cash_balance", "sk_id_prev", "previous_application"),
    ("installments_payments", "sk_id_prev", "previous_application"),
    ("credit_card_balance", "sk_id_prev", "previous_application"),
)
KEY_INTEGRITY_REPORT = union_all(f"""
SELECT '{child}' AS child_table, '{key}' AS key_column, count(*) AS n_rows,
       count(*) FILTER ({key} IS NULL) AS null_key_rows,
       count({key}) FILTER ({key} NOT IN (SELECT {key} FROM {parent})) AS orphan_rows,
       count(*) FILTER ({key} IN (SELECT {key} FROM {parent})) AS matched_rows,
       (SELECT count(*) FROM (SELECT {key} FROM {parent} EXCEPT SELECT {key} FROM {child})) AS childless_parents,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {child} GROUP BY {key})) AS max_rows_per_key
FROM {child}""" for child, key, parent in _FOREIGN_KEYS)
