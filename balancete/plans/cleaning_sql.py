"""SQL equivalents of the queries in `cleaning`."""

from balancete.plans.inputs_sql import (
    LEDGER_VALUES,
    LOADED_INSURERS_CTE,
    TYPED_STATEMENTS_CTE,
    parse_date_sql,
    parse_key_sql,
    clean_text_sql,
)

CLEAN_TEXT = f"""
SELECT source_file, record_no,
    {clean_text_sql("strip_accents(lines.descricao)")} AS descricao,
    {clean_text_sql("lines.descricao")} AS descricao_strict
FROM statement_lines AS lines"""

PARSE_AMOUNTS = f"""
WITH {TYPED_STATEMENTS_CTE}
SELECT source_file, record_no, vl_saldo_inicial, vl_saldo_final FROM typed"""

PARSE_DATES = f"""
SELECT source_file, record_no, {parse_date_sql("data_ref")} AS data_ref FROM statement_lines"""

_TYPE_MISMATCH_EXPRS = ", ".join(
    f"CASE WHEN lines.{column} IS NOT NULL AND fitted.{column} IS NULL THEN '{column}' END"
    for column in LEDGER_VALUES.split(", ")
)

CONFORM_STATEMENTS = f"""
WITH {TYPED_STATEMENTS_CTE},
fitted AS (
    SELECT * EXCLUDE (received_at, cd_conta)
        REPLACE (CASE WHEN length(descricao) <= 255 THEN descricao END AS descricao)
    FROM typed
)
SELECT fitted.*, concat_ws(',', {_TYPE_MISMATCH_EXPRS}) AS misfits
FROM fitted JOIN statement_lines AS lines USING (source_file, record_no)"""

DROP_MISSING = (
    f"{PARSE_AMOUNTS} WHERE vl_saldo_inicial IS NOT NULL AND vl_saldo_final IS NOT NULL"
)

WITHIN_BOUNDS = f"""{PARSE_AMOUNTS}
WHERE abs(vl_saldo_inicial) <= 100000000 AND abs(vl_saldo_final) <= 100000000"""

DEDUPE_FIRST = f"""
WITH chunked AS (
    SELECT source_file, record_no, floor(record_no / 50000)::BIGINT AS chunk_no,
        {parse_key_sql("reg_ans")} AS reg_ans, descricao, vl_saldo_final
    FROM statement_lines
)
SELECT *, count(*) OVER insurer - 1 AS n_dropped
FROM chunked
WINDOW insurer AS (PARTITION BY source_file, chunk_no, reg_ans)
QUALIFY record_no = min(record_no) OVER insurer"""

KEY_VIOLATIONS = f"""
SELECT key AS registro_ans, count(*) AS n_rows, count(DISTINCT razao_social) AS n_names,
    min(record_no) AS first_record
FROM (SELECT *, {parse_key_sql("registro_ans")} AS key FROM registry_lines)
GROUP BY key HAVING key IS NULL OR count(*) > 1"""

_KEYED_RECORDS = f"""
WITH {LOADED_INSURERS_CTE}
SELECT * FROM (SELECT source_file, record_no, {parse_key_sql("reg_ans")} AS reg_ans FROM statement_lines)
WHERE reg_ans IS NOT NULL"""

KEEP_ACTIVE = f"{_KEYED_RECORDS} AND reg_ans IN (SELECT registro_ans FROM insurers)"

ORPHAN_ROWS = f"{_KEYED_RECORDS} AND reg_ans NOT IN (SELECT registro_ans FROM insurers)"
