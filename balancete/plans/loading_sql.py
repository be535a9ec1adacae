"""SQL equivalents of the queries in `loading`."""

from balancete.plans.inputs_sql import (
    CONTROL_TOTALS,
    LEDGER_VALUES,
    LOADED_INSURERS_CTE,
    LOADED_STATEMENTS_CTE,
    clean_text_sql,
)

LOAD_REGISTRY = f"WITH {LOADED_INSURERS_CTE} SELECT registro_ans, razao_social, record_no FROM insurers"

LOAD_LEDGER = f"WITH {LOADED_STATEMENTS_CTE} SELECT * FROM loaded"

LOAD_TABLES = f"""
WITH {LOADED_STATEMENTS_CTE}
SELECT 'registry' AS table_name, count(*) AS n_rows FROM insurers
UNION ALL
SELECT 'registry_quarantine', count(*) FROM registry_lines ANTI JOIN insurers USING (record_no)
UNION ALL SELECT 'ledger', count(*) FROM loaded
UNION ALL SELECT 'quarantine', count(reason) FROM checked"""

LOAD_LEDGER_LITERAL = f"""
WITH {LOADED_STATEMENTS_CTE},
firsts AS (
    SELECT typed.* REPLACE ({clean_text_sql("lines.descricao")} AS descricao)
    FROM typed JOIN statement_lines AS lines USING (source_file, record_no)
    QUALIFY row_number() OVER (
        PARTITION BY source_file, floor(record_no / 50000), typed.reg_ans ORDER BY record_no) = 1
)
SELECT source_file, record_no, {LEDGER_VALUES}
FROM firsts
WHERE reg_ans IN (SELECT registro_ans FROM insurers) AND coalesce(length(descricao), 0) <= 255
    AND vl_saldo_final IS NOT NULL AND vl_saldo_inicial IS NOT NULL"""

QUARANTINE_REJECTS = f"""
WITH {LOADED_STATEMENTS_CTE}
SELECT source_file, record_no, reason, lines.* EXCLUDE (source_file, record_no, received_at)
FROM checked JOIN statement_lines AS lines USING (source_file, record_no)
WHERE reason IS NOT NULL"""

_REPAIRED_AMOUNT_EXPRS = ", ".join(
    rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]{{1,3}}(\.[0-9]{{3}})+,[0-9]+ *')
        THEN replace({column}, '.', '') ELSE {column} END AS {column}"""
    for column in ("vl_saldo_inicial", "vl_saldo_final")
)

# The nested CTE shadows `statement_lines` so that the second load reads the repaired records.
REPAIR_AMOUNTS = f"""
WITH first_load AS ({LOAD_LEDGER}),
repaired AS (
    SELECT * REPLACE ({_REPAIRED_AMOUNT_EXPRS}), NULL AS received_at
    FROM ({QUARANTINE_REJECTS}) WHERE reason = 'bad_amount'
),
second_load AS (WITH statement_lines AS (FROM repaired) FROM ({LOAD_LEDGER}))
SELECT * EXCLUDE (load_no)
FROM (SELECT *, 1 AS load_no FROM first_load UNION ALL SELECT *, 2 FROM second_load)
QUALIFY min(load_no) OVER (PARTITION BY source_file, {LEDGER_VALUES}) = 2"""

LOAD_RECONCILIATION = f"""
WITH {LOADED_STATEMENTS_CTE}
SELECT source_file, count(*) AS n_read,
    count(*) FILTER (reason IS NULL) AS n_loaded,
    count(*) FILTER (reason = 'bad_key') AS n_bad_key,
    count(*) FILTER (reason = 'long_description') AS n_long_description,
    count(*) FILTER (reason = 'bad_amount') AS n_bad_amount,
    count(*) FILTER (reason = 'unknown_insurer') AS n_unknown_insurer,
    count(*) FILTER (reason = 'duplicate') AS n_duplicate,
    count(*) FILTER (reason IS NULL AND data_ref IS NULL) AS n_undated,
    coalesce(sum(vl_saldo_final) FILTER (reason IS NULL), 0) AS total
FROM checked GROUP BY ALL"""

RESUME_LOAD = f"""
WITH {LOADED_STATEMENTS_CTE} SELECT source_file, {CONTROL_TOTALS} FROM loaded GROUP BY ALL"""

ADMIT_LATE_INSURERS = f"""
WITH {LOADED_STATEMENTS_CTE},
sound AS (
    SELECT reg_ans, vl_saldo_final, registro_ans IS NULL AS was_held,
        NOT was_held OR reason IS DISTINCT FROM 'unknown_insurer' AS is_known,
        row_number() OVER (PARTITION BY source_file, {LEDGER_VALUES}) = 1 AS is_first
    FROM checked LEFT JOIN stored_registry ON reg_ans = registro_ans
    WHERE coalesce(reason, 'duplicate') IN ('duplicate', 'unknown_insurer')
)
SELECT reg_ans, count(*) FILTER (was_held) AS n_held,
    count(*) FILTER (was_held AND is_known AND is_first) AS n_admitted,
    count(*) FILTER (was_held AND is_known AND NOT is_first) AS n_duplicate,
    count(*) FILTER (NOT is_known) AS n_waiting,
    count(*) FILTER (is_known AND is_first) AS n_rows,
    coalesce(sum(vl_saldo_final) FILTER (is_known AND is_first), 0) AS total
FROM sound GROUP BY ALL"""
