"""DuckDB reference queries for the output of the history streams after all input is processed."""

from __future__ import annotations

from riskloom.plans.history_sql import BUREAU_BALANCE_ROLLUP, INSTALLMENTS_ROLLUP

PAYMENT_BEHAVIOUR = (
    f"SELECT sk_id_prev, COLUMNS('overdue|payment_ratio') FROM ({INSTALLMENTS_ROLLUP})"
)

CREDITS_WITH_BALANCES = f"""
SELECT * FROM (SELECT sk_id_bureau, sk_id_curr FROM bureau) LEFT JOIN ({BUREAU_BALANCE_ROLLUP}) USING (sk_id_bureau)"""
