"""SQL equivalents of the deterministic queries in `ledger`."""

from balancete.plans.inputs_sql import CLAIMS_CTE, LEDGER_VALUES, format_amount_sql

COUNT_ROWS = """
SELECT 'stored_ledger' AS table_name, count(*) AS n_rows FROM stored_ledger
UNION ALL SELECT 'stored_registry', count(*) FROM stored_registry"""

MATCH_CATEGORY = f"WITH {CLAIMS_CTE} SELECT {LEDGER_VALUES} FROM claims"

TRAILING_PERIOD = "SELECT * FROM stored_ledger WHERE data_ref >= DATE '2024-09-30'"

ATTACH_NAMES = f"""
SELECT {LEDGER_VALUES}, razao_social
FROM stored_ledger JOIN stored_registry ON reg_ans = registro_ans"""

SUM_BY = f"""
WITH {CLAIMS_CTE} SELECT reg_ans, data_ref, sum(vl_saldo_final) AS total FROM claims GROUP BY ALL"""

TOP_K = f"""
SELECT row_number() OVER (ORDER BY total DESC, reg_ans, data_ref)::INTEGER AS place, *
FROM ({SUM_BY}) QUALIFY place <= 10"""

FORMAT_AMOUNTS = f"""
SELECT * REPLACE (
    {format_amount_sql("vl_saldo_final")} AS vl_saldo_final,
    {format_amount_sql("vl_saldo_inicial")} AS vl_saldo_inicial)
FROM stored_ledger"""
