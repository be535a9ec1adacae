"""SQL equivalents of the queries in `publishing`."""

from balancete.plans.inputs_sql import (
    LEDGER_VALUES,
    LOADED_STATEMENTS_CTE,
    NAMED_CLAIMS_CTE,
    format_amount_sql,
)

PUBLISH_TO_DATABASE = """
SELECT registro_ans, razao_social, count(reg_ans) AS n_rows,
    coalesce(sum(vl_saldo_final), 0) AS total, max(data_ref) AS last_date
FROM stored_registry
LEFT JOIN stored_ledger ON reg_ans = registro_ans AND coalesce(length(descricao), 0) <= 255
WHERE coalesce(length(razao_social), 0) <= 255
GROUP BY ALL"""

_PUBLISHED_CTE = """
fitting_registry AS (FROM stored_registry WHERE coalesce(length(razao_social), 0) <= 255),
fitting_ledger AS (
    FROM stored_ledger SEMI JOIN fitting_registry ON reg_ans = registro_ans
    WHERE coalesce(length(descricao), 0) <= 255
)"""

APPEND_TO_DATABASE = f"""
WITH {_PUBLISHED_CTE}, {LOADED_STATEMENTS_CTE},
registry AS (
    FROM fitting_registry UNION ALL
    SELECT registro_ans, razao_social FROM insurers ANTI JOIN fitting_registry USING (registro_ans)
),
ledger AS (
    SELECT NULL AS source_file, {LEDGER_VALUES} FROM fitting_ledger UNION ALL
    SELECT DISTINCT source_file, {LEDGER_VALUES}
    FROM checked WHERE coalesce(reason, 'duplicate') IN ('duplicate', 'unknown_insurer')
)
SELECT registro_ans, razao_social, count(reg_ans) - count(source_file) AS n_before,
    count(reg_ans) AS n_rows, coalesce(sum(vl_saldo_final), 0) AS total, max(data_ref) AS last_date
FROM registry LEFT JOIN ledger ON reg_ans = registro_ans GROUP BY ALL"""

REPORT_FROM_DATABASE = f"""
WITH {_PUBLISHED_CTE}, {NAMED_CLAIMS_CTE},
periods(n_months, earliest) AS (VALUES (3, DATE '2024-09-30'), (12, DATE '2023-12-31')),
totals AS (
    SELECT n_months, min(razao_social) AS operadora, sum(vl_saldo_final) AS total,
        min(descricao) AS descricao, data_ref
    FROM named_claims SEMI JOIN fitting_registry USING (registro_ans)
    JOIN periods ON data_ref >= earliest
    WHERE length(descricao) <= 255 GROUP BY n_months, name_key, data_ref
)
SELECT n_months,
    row_number() OVER (PARTITION BY n_months ORDER BY total DESC, operadora, data_ref) AS place,
    operadora, {format_amount_sql("total")} AS despesas, descricao, data_ref,
    (SELECT count(*) FROM fitting_registry) AS n_registry,
    (SELECT count(*) FROM fitting_ledger) AS n_ledger
FROM totals QUALIFY place <= 10"""

EXPORT_CATEGORY_TOTALS = f"""
WITH {NAMED_CLAIMS_CTE}
SELECT min(razao_social) AS operadora, data_ref, count(*) AS n_rows,
    {format_amount_sql("sum(vl_saldo_final)")} AS despesas
FROM named_claims WHERE data_ref IS NOT NULL GROUP BY name_key, data_ref"""
