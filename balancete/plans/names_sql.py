"""SQL equivalents of the queries in `names`. The all-pairs comparisons only suit small tables."""

from balancete.plans.inputs_sql import CLAIMS_CTE, LOADED_INSURERS_CTE, NAME_KEY

NAME_COLLISIONS = f"""
SELECT registro_ans, razao_social, min(registro_ans) OVER same_name AS group_id,
    count(*) OVER same_name AS n_insurers,
    count(DISTINCT razao_social) OVER same_name AS n_spellings
FROM stored_registry
WINDOW same_name AS (PARTITION BY {NAME_KEY})
QUALIFY n_insurers > 1"""

SIMILAR_NAMES = f"""
WITH names AS (
    SELECT registro_ans, name,
        list_distinct([substr(name, start, 3) FOR start IN range(1, length(name) - 1)]) AS trigrams
    FROM (SELECT registro_ans, {NAME_KEY} AS name FROM stored_registry) WHERE length(name) >= 3
),
pairs AS (
    SELECT one.registro_ans AS left_id, other.registro_ans AS right_id,
        len(list_intersect(one.trigrams, other.trigrams)) AS n_shared,
        len(one.trigrams) + len(other.trigrams) - n_shared AS n_either
    FROM names AS one
    JOIN names AS other ON one.registro_ans < other.registro_ans AND one.name <> other.name
)
SELECT left_id, right_id, n_shared / n_either AS similarity
FROM pairs WHERE n_shared * 5 >= n_either * 4"""

_GROUP_MEMBERS_CTE = f"""{LOADED_INSURERS_CTE},
names AS (
    SELECT registro_ans, nullif(trim({NAME_KEY}, ' '), '') AS legal,
        nullif(trim(upper(strip_accents(nome_fantasia)), ' '), '') AS trade
    FROM insurers
),
links AS (
    SELECT one.registro_ans AS here, other.registro_ans AS there
    FROM names AS one JOIN names AS other ON one.legal = other.legal OR one.trade = other.trade
),
reached(registro_ans, here) AS (
    SELECT registro_ans, registro_ans FROM names
    UNION SELECT registro_ans, there FROM reached JOIN links USING (here)
),
members AS (SELECT registro_ans, min(here) AS group_id FROM reached GROUP BY ALL)"""

INSURER_GROUPS = f"""
WITH RECURSIVE {CLAIMS_CTE}, {_GROUP_MEMBERS_CTE},
spends AS (
    SELECT reg_ans, sum(movement) AS spend FROM claims WHERE year(data_ref) = 2024 GROUP BY ALL
)
SELECT registro_ans, group_id, count(*) OVER company AS group_size,
    coalesce(sum(spend) OVER company, 0) AS group_spend
FROM members LEFT JOIN spends ON reg_ans = registro_ans
WINDOW company AS (PARTITION BY group_id)"""

TOP_SPENDERS_BY_GROUP = f"""
WITH RECURSIVE {CLAIMS_CTE}, {_GROUP_MEMBERS_CTE},
periods(n_months, earliest) AS (VALUES (3, DATE '2024-09-30'), (12, DATE '2023-12-31')),
totals AS (
    SELECT n_months, group_id, sum(vl_saldo_final) AS total
    FROM claims JOIN members ON reg_ans = registro_ans JOIN periods ON data_ref >= earliest
    GROUP BY ALL
)
SELECT n_months, row_number() OVER (PARTITION BY n_months ORDER BY total DESC, group_id) AS place,
    group_id, razao_social AS operadora, group_size, total
FROM totals JOIN insurers ON group_id = registro_ans
JOIN (SELECT group_id, count(*) AS group_size FROM members GROUP BY ALL) USING (group_id)
QUALIFY place <= 10"""
