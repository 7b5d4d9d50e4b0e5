"""DuckDB reference queries for the output of the application streams after all input is processed."""

from __future__ import annotations

from riskloom.plans.intake_sql import DEDUPLICATED_LINES
from riskloom.plans.preparation_sql import IMPUTE_APPLICATIONS, LABEL_ENCODE
from riskloom.plans.profiling_sql import MISSING_RATES
from riskloom.plans.tables import TEST
from riskloom.plans.tables_sql import APPLICATION_NUMERIC_COLUMNS, get_columns

LATEST_APPLICATIONS = f"SELECT {', '.join(get_columns(TEST))}, line_id, n_versions FROM ({DEDUPLICATED_LINES})"

MISSING_RATE_DRIFT = f"""
SELECT column_name, (SELECT count(*) FROM application_test) AS n_rows, test_missing AS n_missing,
       test_pct AS stream_pct, train_pct, test_pct - train_pct AS gap_pct
FROM ({MISSING_RATES})"""

PREPARED_TEST_APPLICATIONS = f"""
SELECT codes.* EXCLUDE (side), {", ".join(APPLICATION_NUMERIC_COLUMNS)}
FROM ({LABEL_ENCODE}) codes JOIN ({IMPUTE_APPLICATIONS}) USING (side, sk_id_curr)
WHERE side = 'test'"""
