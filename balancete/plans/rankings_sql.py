"""SQL equivalents of the `rankings` queries. DuckDB sorts nulls last by default."""

from balancete.plans.inputs_sql import (
    CATEGORY,
    NAME_KEY,
    NAMED_CLAIMS_CTE,
    QUARTER,
    format_amount_sql,
)


def _top_by_name_and_date_sql(start_date: str) -> str:
    return f"""
WITH {NAMED_CLAIMS_CTE},
totals AS (
    SELECT min(razao_social) AS operadora, sum(vl_saldo_final) AS total,
        min(descricao) AS descricao, data_ref
    FROM named_claims WHERE data_ref >= DATE '{start_date}' GROUP BY name_key, data_ref
)
SELECT row_number() OVER (ORDER BY total DESC, operadora, data_ref)::INTEGER AS place, operadora,
    {format_amount_sql("total")} AS despesas, descricao, data_ref
FROM totals QUALIFY place <= 10"""


def _top_names_cte(start_date: str) -> str:
    return f"""
WITH {NAMED_CLAIMS_CTE},
recent AS (FROM named_claims WHERE data_ref >= DATE '{start_date}'),
totals AS (
    SELECT name_key, min(razao_social) AS operadora, sum(vl_saldo_final) AS total
    FROM recent GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (ORDER BY total DESC, operadora)::INTEGER AS place
    FROM totals QUALIFY place <= 10
)"""


TOP_SPENDERS_QUARTER = _top_by_name_and_date_sql("2024-09-30")

TOP_SPENDERS_YEAR = _top_by_name_and_date_sql("2023-12-31")

TOP_SPENDERS_QUARTER_TOTAL = (
    f"{_top_names_cte('2024-09-30')} SELECT place, operadora, total FROM best"
)

TOP_SPENDERS_YEAR_TOTAL = (
    f"{_top_names_cte('2023-12-31')} SELECT place, operadora, total FROM best"
)

TOP_SPENDER_LINES = f"""{_top_names_cte("2023-12-31")}
SELECT place, operadora, reg_ans, razao_social, descricao, data_ref, vl_saldo_final
FROM best JOIN recent ON best.name_key IS NOT DISTINCT FROM recent.name_key"""

TOP_SPENDERS_EVERY_CATEGORY = f"""
WITH totals AS (
    SELECT {CATEGORY} AS category, min(razao_social) AS operadora, sum(vl_saldo_final) AS total
    FROM stored_ledger JOIN stored_registry ON reg_ans = registro_ans
    WHERE descricao IS NOT NULL AND data_ref >= DATE '2023-12-31'
    GROUP BY category, {NAME_KEY}
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY total DESC, operadora)::INTEGER AS place,
    operadora, total
FROM totals QUALIFY place <= 10"""

TOP_SPENDERS_LATEST_QUARTER = f"""
WITH {NAMED_CLAIMS_CTE},
totals AS (
    SELECT {QUARTER} AS quarter_start, min(razao_social) AS operadora, sum(vl_saldo_final) AS total
    FROM named_claims WHERE data_ref <= DATE '2025-06-30' GROUP BY quarter_start, name_key
)
SELECT row_number() OVER (ORDER BY total DESC, operadora)::INTEGER AS place, *
FROM totals WHERE quarter_start = (SELECT max(quarter_start) FROM totals) QUALIFY place <= 10"""

TOP_SPENDERS_BY_MOVEMENT = f"""
WITH {NAMED_CLAIMS_CTE},
totals AS (
    SELECT min(razao_social) AS operadora, sum(movement) AS spend, sum(vl_saldo_final) AS total
    FROM named_claims WHERE year(data_ref) = 2024 GROUP BY name_key
)
SELECT row_number() OVER (ORDER BY spend DESC, operadora)::INTEGER AS place, *,
    row_number() OVER (ORDER BY total DESC, operadora) AS place_by_total
FROM totals QUALIFY place <= 10"""

TOP_SPENDERS_BACKFILL = f"""
WITH {NAMED_CLAIMS_CTE},
reports AS (
    SELECT month_no, last_day(DATE '2023-01-01' + to_months(month_no::INTEGER)) AS as_of,
        unnest([3, 12]) AS n_months
    FROM range(24) AS months(month_no)
),
totals AS (
    SELECT month_no, as_of, n_months, name_key, min(razao_social) AS operadora,
        sum(vl_saldo_final) AS total
    FROM reports JOIN named_claims ON data_ref BETWEEN as_of - to_months(n_months) AND as_of
    GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (
        PARTITION BY as_of, n_months ORDER BY total DESC, operadora)::INTEGER AS place
    FROM totals QUALIFY place <= 10
)
SELECT best.as_of, best.n_months, best.place, best.operadora, best.total,
    earlier.place AS previous_place
FROM best LEFT JOIN best AS earlier
    ON earlier.month_no = best.month_no - 1 AND earlier.n_months = best.n_months
    AND earlier.name_key IS NOT DISTINCT FROM best.name_key"""
