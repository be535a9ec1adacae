"""SQL for the final state of the `streams` queries that don't parse file contents."""

from balancete.plans.inputs_sql import (
    CURRENT_BALANCES_CTE,
    LOADED_STATEMENTS_CTE,
    TYPED_STATEMENTS_CTE,
)
from balancete.plans.rankings_sql import (
    TOP_SPENDERS_QUARTER_TOTAL,
    TOP_SPENDERS_YEAR_TOTAL,
)

STREAM_LOAD_LEDGER = (
    f"WITH {LOADED_STATEMENTS_CTE} SELECT * EXCLUDE (record_no) FROM loaded"
)

STREAM_TOP_SPENDERS = f"""
SELECT 3 AS n_months, * FROM ({TOP_SPENDERS_QUARTER_TOTAL})
UNION ALL SELECT 12, * FROM ({TOP_SPENDERS_YEAR_TOTAL})"""

STREAM_RESTATED_BALANCES = f"""
WITH {CURRENT_BALANCES_CTE}
SELECT reg_ans, quarter_start, cd_conta,
    first(vl_saldo_final ORDER BY received_at, source_file, record_no) AS first_closing,
    last(vl_saldo_final ORDER BY received_at, source_file, record_no) AS latest_closing,
    max(received_at) AS latest_at, count(*) AS n_records
FROM filed GROUP BY ALL HAVING first_closing <> latest_closing"""

STREAM_INTAKE_MONITOR = f"""
WITH {TYPED_STATEMENTS_CTE}
SELECT received_at::DATE AS received_on, count(*) AS n_records,
    count(*) FILTER (reg_ans IS NULL) AS n_bad_key,
    count(*) FILTER (vl_saldo_inicial IS NULL OR vl_saldo_final IS NULL) AS n_bad_amount,
    count(*) FILTER (data_ref IS NULL) AS n_bad_date
FROM typed GROUP BY ALL"""
