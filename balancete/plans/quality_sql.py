"""SQL equivalents of the queries in `quality`, excluding the random audit sample."""

from balancete.plans.inputs_sql import (
    CATEGORY,
    CURRENT_BALANCES_CTE,
    QUARTER,
    TYPED_STATEMENTS_CTE,
)

COLUMN_PROFILE = """
SELECT source_file, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (trim(value, ' ') = '') AS n_blank, count(DISTINCT value) AS n_distinct,
    max(length(value))::INTEGER AS max_length
FROM statement_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    data_ref, reg_ans, cd_conta, descricao, vl_saldo_inicial, vl_saldo_final))
GROUP BY ALL"""

MISDATED_RECORDS = rf"""
WITH {TYPED_STATEMENTS_CTE},
named AS (
    SELECT *, regexp_extract(source_file, '[^/]*$') AS name FROM typed
    WHERE regexp_matches(name, '^[1-4]T[1-9][0-9]{{3}}\.')
)
SELECT source_file, record_no,
    make_date(TRY_CAST(name[3:6] AS INTEGER), TRY_CAST(name[1] AS INTEGER) * 3 - 2, 1)
        AS file_quarter,
    data_ref, (date_diff('month', file_quarter, {QUARTER}) // 3)::INTEGER AS quarters_off
FROM named WHERE quarters_off <> 0"""

FILING_DELAYS = f"""
WITH {TYPED_STATEMENTS_CTE},
filings AS (
    SELECT {QUARTER} AS quarter_start, min(received_at)::DATE AS first_day,
        count(DISTINCT received_at) AS n_times
    FROM typed WHERE reg_ans IS NOT NULL AND data_ref IS NOT NULL GROUP BY quarter_start, reg_ans
),
delays AS (
    SELECT *, (first_day - (quarter_start + INTERVAL 3 MONTH)::DATE + 1)::INTEGER AS delay,
        cume_dist() OVER (PARTITION BY quarter_start ORDER BY first_day) AS reached
    FROM filings
)
SELECT quarter_start, count(*) AS n_filings, count(*) FILTER (n_times > 1) AS n_resent,
    min(delay) FILTER (reached >= 0.5) AS median_days,
    min(delay) FILTER (reached >= 0.9) AS p90_days, max(delay) AS max_days
FROM delays GROUP BY ALL"""

BALANCE_CONTINUITY = f"""
WITH {CURRENT_BALANCES_CTE}
SELECT reg_ans, later.quarter_start, cd_conta, later.vl_saldo_inicial AS opening,
    earlier.vl_saldo_final AS previous_closing,
    (opening - previous_closing)::DECIMAL(38, 2) AS difference
FROM balances AS later JOIN balances AS earlier USING (reg_ans, cd_conta)
WHERE later.quarter_start = earlier.quarter_start + INTERVAL 3 MONTH
    AND year(later.quarter_start) = year(earlier.quarter_start) AND difference <> 0"""

ACCOUNT_ROLLUP_CHECK = f"""
WITH {CURRENT_BALANCES_CTE},
children AS (
    SELECT reg_ans, quarter_start, parent.cd_conta, parent.vl_saldo_final AS reported,
        child.vl_saldo_final AS amount
    FROM balances AS child JOIN balances AS parent USING (reg_ans, quarter_start)
    WHERE starts_with(child.cd_conta, parent.cd_conta) AND child.cd_conta <> parent.cd_conta
    QUALIFY row_number() OVER (
        PARTITION BY reg_ans, quarter_start, child.cd_conta
        ORDER BY length(parent.cd_conta) DESC) = 1
)
SELECT reg_ans, quarter_start, cd_conta, reported, count(*) AS n_children,
    sum(amount) AS children_total, reported - children_total AS difference
FROM children GROUP BY reg_ans, quarter_start, cd_conta, reported HAVING difference <> 0"""

RESTATEMENT_DIFF = f"""
WITH {CURRENT_BALANCES_CTE},
stored AS (
    SELECT reg_ans, {QUARTER} AS quarter_start, {CATEGORY} AS category,
        sum(vl_saldo_final) AS old_total
    FROM stored_ledger WHERE descricao IS NOT NULL AND data_ref IS NOT NULL GROUP BY ALL
),
delivered AS (
    SELECT reg_ans, quarter_start, {CATEGORY} AS category, sum(vl_saldo_final) AS new_total
    FROM balances WHERE descricao IS NOT NULL AND year(quarter_start) IN (2024, 2025) GROUP BY ALL
)
SELECT *, CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
    ELSE 'changed' END AS change_kind
FROM (FROM stored FULL JOIN delivered USING (reg_ans, quarter_start, category))
SEMI JOIN stored USING (reg_ans, quarter_start)
SEMI JOIN delivered USING (reg_ans, quarter_start)
WHERE old_total IS DISTINCT FROM new_total"""

MISSING_FILINGS = f"""
WITH expected AS (
    SELECT registro_ans, number, (DATE '2023-01-01' + to_months(number * 3))::DATE AS quarter_start
    FROM (SELECT registro_ans, unnest(range(8))::INTEGER AS number FROM stored_registry)
),
missed AS (
    SELECT *, number - row_number() OVER (PARTITION BY registro_ans ORDER BY number) AS run
    FROM expected
    ANTI JOIN (SELECT reg_ans AS registro_ans, {QUARTER} AS quarter_start FROM stored_ledger)
        USING (registro_ans, quarter_start)
)
SELECT registro_ans, min(quarter_start) AS first_quarter, max(quarter_start) AS last_quarter,
    count(*)::INTEGER AS n_quarters
FROM missed GROUP BY registro_ans, run"""

# Each of the two medians may average two values, so two extra decimal places keep them exact.
MOVEMENT_OUTLIERS = f"""
WITH movements AS (
    SELECT reg_ans, {CATEGORY} AS category, {QUARTER} AS quarter_start,
        sum(vl_saldo_final - vl_saldo_inicial) AS movement
    FROM stored_ledger WHERE descricao IS NOT NULL AND data_ref IS NOT NULL GROUP BY ALL
),
centred AS (
    SELECT *, median(movement::DECIMAL(38, 4)) OVER series AS usual FROM movements
    WINDOW series AS (PARTITION BY reg_ans, category) QUALIFY count(*) OVER series >= 6
),
scaled AS (
    SELECT *, median(abs(movement::DECIMAL(38, 4) - usual)) OVER (PARTITION BY reg_ans, category)
        AS spread
    FROM centred
)
SELECT * REPLACE (usual::DOUBLE AS usual, spread::DOUBLE AS spread)
FROM scaled WHERE spread > 0 AND abs(movement::DECIMAL(38, 4) - usual) > 10 * spread"""
