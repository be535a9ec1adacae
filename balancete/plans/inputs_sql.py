"""SQL expressions and CTEs shared by the other ``_sql`` modules."""

CLAIMS_KEY = "'EVENTOS SINISTROS CONHECIDOS OU AVISADOS DE ASSISTENCIA A SAUDE MEDICO HOSPITALAR'"
CATEGORY = "upper(strip_accents(descricao))"
NAME_KEY = "upper(strip_accents(razao_social))"
QUARTER = "date_trunc('quarter', data_ref)::DATE"
LEDGER_VALUES = "reg_ans, descricao, vl_saldo_final, vl_saldo_inicial, data_ref"
CONTROL_TOTALS = """
    count(*) AS n_rows, count(DISTINCT reg_ans) AS n_insurers, sum(vl_saldo_final) AS total"""


def parse_key_sql(expr: str) -> str:
    """Build a SQL expression that parses a registration number."""
    return f"""(CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim({expr}, ' ') AS INTEGER) END)::BIGINT"""


def parse_date_sql(expr: str) -> str:
    """Build a SQL expression that parses a day-first or ISO date."""
    return f"""(CASE
        WHEN regexp_full_match({expr}, ' *[0-9][0-9]?/[0-9][0-9]?/[1-9][0-9]{{3}} *')
            THEN try_strptime(trim({expr}, ' '), '%d/%m/%Y')
        WHEN regexp_full_match({expr}, ' *[1-9][0-9]{{3}}-[0-9][0-9]-[0-9][0-9] *')
            THEN try_strptime(trim({expr}, ' '), '%Y-%m-%d') END)::DATE"""


def clean_text_sql(expr: str) -> str:
    """Build a SQL expression that keeps only ASCII letters, digits and whitespace."""
    return rf"regexp_replace({expr}, '[^A-Za-z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g')"


def format_amount_sql(amount: str) -> str:
    """Build a SQL expression that formats an amount like ``1.234,50`` without casting to float."""
    reversed_integer_part = f"reverse(split_part(abs({amount})::VARCHAR, '.', 1))"
    return rf"""(CASE WHEN {amount} < 0 THEN '-' ELSE '' END
        || ltrim(reverse(regexp_replace({reversed_integer_part}, '(...)', '\1.', 'g')), '.')
        || ',' || right({amount}::VARCHAR, 2))"""


CLAIMS_CTE = f"""
claims AS (
    SELECT *, vl_saldo_final - vl_saldo_inicial AS movement
    FROM stored_ledger WHERE {CATEGORY} = {CLAIMS_KEY}
),
quarterly_spend AS (
    SELECT reg_ans, {QUARTER} AS quarter_start, sum(movement) AS spend
    FROM claims WHERE data_ref IS NOT NULL GROUP BY ALL
)"""

NAMED_CLAIMS_CTE = f"""{CLAIMS_CTE},
named_claims AS (
    SELECT *, {NAME_KEY} AS name_key FROM claims JOIN stored_registry ON reg_ans = registro_ans
)"""

LOADED_INSURERS_CTE = f"""
insurers AS (
    SELECT * FROM (SELECT * REPLACE ({parse_key_sql("registro_ans")} AS registro_ans) FROM registry_lines)
    WHERE registro_ans IS NOT NULL AND coalesce(length(razao_social), 0) <= 255
    QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY record_no) = 1
)"""

# Parse amounts as digit strings: `kept` is the amount truncated to whole cents, and `rest` holds
# the remaining digits, which are used to round half to even.
PARSED_AMOUNTS_CTE = r"""
amount_parts AS (
    SELECT text, unnest(regexp_extract(
        text, '^ *([+-]?)([0-9]*)[.,]?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
        ['sign', 'whole', 'fraction', 'exponent']))
    FROM (SELECT DISTINCT unnest([vl_saldo_inicial, vl_saldo_final]) AS text FROM statement_lines)
),
amount_cents AS (
    SELECT text, sign, ltrim(whole || fraction, '0') AS digits,
        greatest(-1, least(31, length(digits) - length(fraction) + 2
            + coalesce(TRY_CAST(exponent AS DOUBLE), 0)))::INTEGER AS n_kept,
        ('0' || rpad(digits, greatest(n_kept, 0), '0'))::HUGEINT AS kept,
        CASE WHEN n_kept < 0 THEN '' ELSE rtrim(substr(digits, n_kept + 1), '0') END AS rest,
        kept + (rest > '5' OR rest = '5' AND kept % 2 = 1)::INTEGER AS cents
    FROM amount_parts WHERE whole || fraction <> ''
),
amounts AS (
    SELECT text, (TRY_CAST(sign || cents AS DECIMAL(30, 0)) * 0.01)::DECIMAL(30, 2) AS amount
    FROM amount_cents
)"""

TYPED_STATEMENTS_CTE = f"""{PARSED_AMOUNTS_CTE},
typed AS (
    SELECT source_file, record_no, received_at, cd_conta,
        {parse_key_sql("reg_ans")} AS reg_ans,
        {clean_text_sql("strip_accents(descricao)")} AS descricao,
        closing.amount AS vl_saldo_final,
        opening.amount AS vl_saldo_inicial,
        {parse_date_sql("data_ref")} AS data_ref
    FROM statement_lines
    LEFT JOIN amounts AS closing ON closing.text = statement_lines.vl_saldo_final
    LEFT JOIN amounts AS opening ON opening.text = statement_lines.vl_saldo_inicial
)"""

LOADED_STATEMENTS_CTE = f"""{LOADED_INSURERS_CTE}, {TYPED_STATEMENTS_CTE},
checked AS (
    SELECT *, CASE
        WHEN reg_ans IS NULL THEN 'bad_key'
        WHEN length(descricao) > 255 THEN 'long_description'
        WHEN vl_saldo_final IS NULL OR vl_saldo_inicial IS NULL THEN 'bad_amount'
        WHEN reg_ans NOT IN (SELECT registro_ans FROM insurers) THEN 'unknown_insurer'
        WHEN row_number() OVER (PARTITION BY source_file, {LEDGER_VALUES} ORDER BY record_no) > 1
            THEN 'duplicate' END AS reason
    FROM typed
),
loaded AS (SELECT source_file, record_no, {LEDGER_VALUES} FROM checked WHERE reason IS NULL)"""

CURRENT_BALANCES_CTE = f"""{LOADED_STATEMENTS_CTE},
filed AS (
    SELECT * REPLACE (trim(cd_conta, ' ') AS cd_conta), {QUARTER} AS quarter_start
    FROM checked
    WHERE coalesce(reason, 'duplicate') = 'duplicate'
        AND data_ref IS NOT NULL AND trim(cd_conta, ' ') <> ''
),
balances AS (
    SELECT * FROM filed
    QUALIFY row_number() OVER (
        PARTITION BY reg_ans, quarter_start, cd_conta
        ORDER BY received_at DESC, source_file DESC, record_no DESC) = 1
)"""
