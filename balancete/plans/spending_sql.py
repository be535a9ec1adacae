"""SQL equivalents of the `spending` queries."""

from balancete.plans.inputs_sql import (
    CATEGORY,
    CLAIMS_CTE,
    CLAIMS_KEY,
    LEDGER_VALUES,
    LOADED_INSURERS_CTE,
    LOADED_STATEMENTS_CTE,
    QUARTER,
)

SPEND_BY_SEGMENT = f"""
WITH {CLAIMS_CTE}, {LOADED_INSURERS_CTE},
segmented AS (
    SELECT reg_ans, movement,
        coalesce(nullif(upper(trim(modalidade, ' ')), ''), 'unknown') AS modalidade,
        coalesce(nullif(upper(trim(uf, ' ')), ''), 'unknown') AS uf
    FROM claims JOIN insurers ON reg_ans = registro_ans WHERE year(data_ref) = 2024
)
SELECT CASE WHEN modalidade IS NULL AND uf IS NULL THEN 'all' WHEN modalidade IS NULL THEN 'uf'
        WHEN uf IS NULL THEN 'modalidade' ELSE 'both' END AS breakdown,
    modalidade, uf, count(DISTINCT reg_ans) AS n_insurers, sum(movement) AS spend
FROM segmented GROUP BY CUBE (modalidade, uf) HAVING count(*) > 0"""

BALANCES_BY_QUARTER = f"""
SELECT reg_ans, {CATEGORY} AS category, year(data_ref)::INTEGER AS ref_year,
    sum(vl_saldo_final) FILTER (quarter(data_ref) = 1) AS q1,
    sum(vl_saldo_final) FILTER (quarter(data_ref) = 2) AS q2,
    sum(vl_saldo_final) FILTER (quarter(data_ref) = 3) AS q3,
    sum(vl_saldo_final) FILTER (quarter(data_ref) = 4) AS q4
FROM stored_ledger WHERE descricao IS NOT NULL AND data_ref IS NOT NULL GROUP BY ALL"""

SPEND_GROWTH = f"""
WITH {CLAIMS_CTE},
paired AS (
    SELECT own.*, earlier.spend AS earlier_spend,
        date_diff('month', earlier.quarter_start, own.quarter_start) AS n_months
    FROM quarterly_spend AS own JOIN quarterly_spend AS earlier USING (reg_ans)
)
SELECT reg_ans, quarter_start, spend,
    max(earlier_spend) FILTER (n_months = 3) AS previous_spend,
    max(earlier_spend) FILTER (n_months = 12) AS year_ago_spend,
    CASE WHEN year_ago_spend > 0 THEN (spend - year_ago_spend)::DOUBLE / year_ago_spend END
        AS yearly_growth,
    sum(earlier_spend) FILTER (n_months BETWEEN 0 AND 9) AS rolling_spend,
    (count(*) FILTER (n_months BETWEEN 0 AND 9))::INTEGER AS n_quarters
FROM paired GROUP BY reg_ans, quarter_start, spend"""

MARKET_CONCENTRATION = f"""
WITH {CLAIMS_CTE},
ranked AS (
    SELECT *, sum(spend) OVER (PARTITION BY quarter_start) AS total,
        row_number() OVER largest_first AS place, sum(spend) OVER largest_first AS reached
    FROM quarterly_spend WHERE spend > 0
    WINDOW largest_first AS (PARTITION BY quarter_start ORDER BY spend DESC, reg_ans)
)
SELECT quarter_start, count(*) AS n_insurers, sum(spend) AS total_spend,
    sum(spend::DOUBLE / total) FILTER (place <= 10) AS top_ten_share,
    sum(pow(spend::DOUBLE / total, 2)) AS hhi,
    min(place) FILTER (reached * 5 >= total * 4) AS n_for_80
FROM ranked GROUP BY ALL"""

CLAIMS_RATIO = f"""
WITH movements AS (
    SELECT reg_ans, year(data_ref)::INTEGER AS ref_year, {CATEGORY} AS category,
        vl_saldo_final - vl_saldo_inicial AS movement
    FROM stored_ledger WHERE data_ref IS NOT NULL
),
yearly AS (
    SELECT reg_ans, ref_year, sum(movement) FILTER (category = {CLAIMS_KEY}) AS spend,
        sum(movement) FILTER (category = 'MENSALIDADES DOS PLANOS') AS income,
        CASE WHEN income > 0 THEN spend::DOUBLE / income END AS ratio
    FROM movements GROUP BY reg_ans, ref_year
)
SELECT *, median(ratio) OVER (PARTITION BY ref_year) AS median_ratio
FROM yearly WHERE spend IS NOT NULL OR income IS NOT NULL"""

INACTIVE_SHARE = f"""
WITH {LOADED_STATEMENTS_CTE},
delivered AS (
    SELECT DISTINCT source_file, {LEDGER_VALUES},
        reason IS NOT DISTINCT FROM 'unknown_insurer' AS is_inactive
    FROM checked
    WHERE coalesce(reason, 'duplicate') IN ('duplicate', 'unknown_insurer')
        AND data_ref IS NOT NULL AND {CATEGORY} = {CLAIMS_KEY}
)
SELECT {QUARTER} AS quarter_start, count(DISTINCT reg_ans) AS n_insurers,
    count(DISTINCT reg_ans) FILTER (is_inactive) AS n_inactive, sum(vl_saldo_final) AS total,
    coalesce(sum(vl_saldo_final) FILTER (is_inactive), 0) AS inactive_total,
    inactive_total::DOUBLE / nullif(total, 0) AS share
FROM delivered GROUP BY quarter_start"""
