"""Parse registration numbers and monetary amounts into exact types, and format amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(30,2)"
TOTAL_TYPE = "decimal(38,2)"

_OVERFLOW_DIGITS = 29
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_AMOUNT_PATTERN = r"\A *[+-]?[0-9]{1,28}+(?:[.,][0-9]{0,2}+)?+ *\z"
_GENERAL_AMOUNT_PATTERN = (
    r"\A *[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_GROUPED_AMOUNT_PATTERN = r"\A *[+-]?[0-9]{1,3}(?:\.[0-9]{3})++,[0-9]+ *\z"


def parse_key(text: Column) -> Column:
    """Parse a registration number (a signed 32-bit integer in ASCII digits); null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a balance with a decimal comma or point, rounding half-even to the cent.

    Returns null for malformed text, thousands separators and magnitudes of 1e28 or more. The
    amount is never converted to floating point. Most amounts need no rounding and are cast directly.
    """
    direct_cast = F.replace(text, F.lit(","), F.lit(".")).cast(AMOUNT_TYPE)
    rounded = F.bround(_truncate_to_four_decimals(text), 2).try_cast(AMOUNT_TYPE)
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), direct_cast).when(
        text.rlike(_GENERAL_AMOUNT_PATTERN), rounded
    )


def _truncate_to_four_decimals(text: Column) -> Column:
    """Truncate a number of any length or exponent to four decimals that round to the same cent.

    The fourth decimal is a sticky digit: the first nonzero digit after the third. It stops a value
    just above the midpoint from being rounded as a tie. A plain cast would cause double rounding.
    """
    significant_digits = F.regexp_replace(text, r"\A[^1-9eE]+|[eE].*|[^0-9]", "")
    n_integer_digits = F.length(F.regexp_extract(text, r"\A[ +-]*+0*+([0-9]*)", 1))
    n_zeros_after_point = F.length(F.regexp_extract(text, r"\A[ +-]*+0*+[.,](0*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"), F.lit(0.0)
    )

    # The value is 0.<significant_digits> * 10^power. Outside the clamp it rounds to 0 or overflows.
    power = n_integer_digits - n_zeros_after_point + exponent
    power = F.greatest(
        F.lit(-3.0), F.least(power, F.lit(float(_OVERFLOW_DIGITS)))
    ).cast("int")

    padding = F.repeat(F.lit("0"), _OVERFLOW_DIGITS - power)
    padded = F.concat(padding, significant_digits, F.lit("0" * (_OVERFLOW_DIGITS + 3)))
    truncated = F.regexp_replace(
        padded, rf"\A(.{{{_OVERFLOW_DIGITS}}})(...)0*+(.?).*", "$1.$2$3"
    )
    sign = F.when(F.ltrim(text).startswith("-"), "-").otherwise("")
    return F.concat(sign, truncated).cast("decimal(38,4)")


def remove_grouping(text: Column) -> Column:
    """Remove thousands separators from amounts like ``-1.234,56``; leave other text unchanged."""
    return F.when(
        text.rlike(_GROUPED_AMOUNT_PATTERN), F.replace(text, F.lit("."))
    ).otherwise(text)


def format_amount(amount: Column, grouping: bool = True) -> Column:
    """Format an amount in Brazilian notation: ``1.234.567,80``, or ``1234567,80`` ungrouped."""
    return F.translate(F.format_number(amount, 2), ".,", ",." if grouping else ",")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since wide decimal division keeps only six places; null on divide by 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def null_to_zero(total: Column) -> Column:
    """Coalesce a null total, such as the sum of an empty group, to 0.00."""
    return F.coalesce(total.cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))
