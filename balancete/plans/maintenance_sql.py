"""SQL equivalents of the queries in `maintenance`."""

from balancete.plans.inputs_sql import (
    CATEGORY,
    CLAIMS_KEY,
    CONTROL_TOTALS,
    CURRENT_BALANCES_CTE,
    LEDGER_VALUES,
    LOADED_INSURERS_CTE,
    LOADED_STATEMENTS_CTE,
    NAME_KEY,
    QUARTER,
)

SETUP_DATABASE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS column_type,
        count(*) AS n_rows, count({column}) AS n_filled FROM stored_{table}"""
    for table, column, data_type in (
        ("registry", "registro_ans", "bigint"),
        ("registry", "razao_social", "string"),
        ("ledger", "reg_ans", "bigint"),
        ("ledger", "descricao", "string"),
        ("ledger", "vl_saldo_final", "decimal(30,2)"),
        ("ledger", "vl_saldo_inicial", "decimal(30,2)"),
        ("ledger", "data_ref", "date"),
    )
)

APPEND_LEDGER = f"""
WITH {LOADED_STATEMENTS_CTE}
SELECT data_ref, {CONTROL_TOTALS}
FROM (FROM stored_ledger UNION ALL BY NAME FROM loaded) GROUP BY ALL"""

REPLACE_QUARTERS = f"""
WITH {LOADED_STATEMENTS_CTE},
delivered AS (
    SELECT *, {QUARTER} AS quarter_start FROM loaded WHERE year(data_ref) IN (2024, 2025)
),
kept AS (
    FROM (SELECT *, {QUARTER} AS quarter_start FROM stored_ledger)
    ANTI JOIN delivered USING (quarter_start)
)
SELECT quarter_start, {CONTROL_TOTALS}
FROM (FROM kept UNION ALL BY NAME FROM delivered) GROUP BY ALL"""

UPSERT_REGISTRY = f"""
WITH {LOADED_INSURERS_CTE},
compared AS (
    SELECT registro_ans, stored.razao_social AS stored_name, insurers.razao_social AS new_name,
        CASE WHEN stored.registro_ans IS NULL THEN 'added'
            WHEN insurers.registro_ans IS NULL THEN 'removed'
            WHEN stored_name IS DISTINCT FROM new_name THEN 'renamed'
            ELSE 'unchanged' END AS change_kind
    FROM stored_registry AS stored FULL JOIN insurers USING (registro_ans)
)
SELECT registro_ans,
    CASE WHEN change_kind = 'removed' THEN stored_name ELSE new_name END AS razao_social,
    CASE WHEN change_kind = 'renamed' THEN stored_name END AS previous_name,
    change_kind <> 'removed' AS is_active, change_kind
FROM compared"""

MERGE_RESTATEMENTS = f"""
WITH {CURRENT_BALANCES_CTE}
SELECT reg_ans, quarter_start, cd_conta, descricao, vl_saldo_inicial, vl_saldo_final, received_at,
    source_file, record_no
FROM balances"""

YEARLY_REFRESH = f"""
WITH {CURRENT_BALANCES_CTE},
delivered AS (FROM balances WHERE year(quarter_start) IN (2024, 2025)),
ledger AS (
    SELECT {LEDGER_VALUES} FROM delivered
    UNION ALL
    SELECT {LEDGER_VALUES} FROM (SELECT *, {QUARTER} AS quarter_start FROM stored_ledger)
    ANTI JOIN delivered USING (reg_ans, quarter_start)
),
totals AS (
    SELECT n_months, min(razao_social) AS operadora, sum(vl_saldo_final) AS total
    FROM ledger
    JOIN insurers ON reg_ans = registro_ans
    JOIN (VALUES (3, DATE '2025-10-01'), (12, DATE '2025-01-01')) AS periods(n_months, earliest)
        ON data_ref >= earliest
    WHERE {CATEGORY} = {CLAIMS_KEY}
    GROUP BY n_months, {NAME_KEY}
)
SELECT n_months,
    row_number() OVER (PARTITION BY n_months ORDER BY total DESC, operadora)::INTEGER AS place,
    operadora, total
FROM totals QUALIFY place <= 10"""

COMPACT_LEDGER = (
    f"SELECT {LEDGER_VALUES}, count(*) AS n_copies FROM stored_ledger GROUP BY ALL"
)

PURGE_INACTIVE = f"""
WITH {LOADED_INSURERS_CTE}
SELECT reg_ans, count(*) FILTER (registro_ans IS NULL) AS n_deleted,
    coalesce(sum(vl_saldo_final) FILTER (registro_ans IS NULL), 0) AS deleted_total,
    count(registro_ans) AS n_left
FROM stored_ledger LEFT JOIN insurers ON reg_ans = registro_ans GROUP BY reg_ans"""

EXPIRE_OLD_YEARS = """
SELECT CASE WHEN data_ref < DATE '2024-01-01' THEN 'history' ELSE 'ledger' END AS table_name,
    year(data_ref)::INTEGER AS ref_year, count(*) AS n_rows, sum(vl_saldo_final) AS total
FROM stored_ledger GROUP BY ALL"""
