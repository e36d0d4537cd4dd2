"""Money text: parsing raw price text, loose token values, exact rounding and formatting.

All functions take and return Columns, so they run inside whole-stage codegen
(array lambdas run in the JVM) and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitrine.schemas import PRICE

# Legacy price grammar: a Brazilian amount (1.234,56) or a US amount
# (1,234.56), the Brazilian form tried first at each position; the last
# match in the text wins.
COMPAT_PRICE_PATTERN = r"[0-9]{1,3}(?:[.][0-9]{3})*,[0-9]{2}|[0-9]{1,3}(?:,[0-9]{3})*[.][0-9]{2}"

# Strict grammar: maximal numeric runs, of which only whole Brazilian amounts count.
NUMERIC_RUN_PATTERN = r"[0-9][0-9.,]*[0-9]"
STRICT_AMOUNT_PATTERN = r"^([0-9]{1,3}([.][0-9]{3})+|[0-9]+),[0-9]{2}$"

# Any Unicode white-space character (Java's \s alone is ASCII only).
WHITE_SPACE = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"

# Currency token: 'R$', at most one white-space character, then a maximal
# run of digits, dots and commas.
CURRENCY_TOKEN_PATTERN = r"R\$" + WHITE_SPACE + r"?[0-9.,]+"

GRAMMARS = ("compat", "strict")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compat_price(text) -> Column:
    """Legacy parse: last match of either money form, dots deleted, comma as decimal mark."""
    matches = F.regexp_extract_all(_as_col(text), F.lit(COMPAT_PRICE_PATTERN), 0)
    last = F.try_element_at(matches, F.lit(-1))
    return F.translate(last, ",.", ".").try_cast(PRICE)


def strict_price(text) -> Column:
    """Strict parse: the last numeric run that is wholly a Brazilian amount."""
    runs = F.regexp_extract_all(_as_col(text), F.lit(NUMERIC_RUN_PATTERN), 0)
    amounts = F.filter(runs, lambda r: r.rlike(STRICT_AMOUNT_PATTERN))
    last = F.try_element_at(amounts, F.lit(-1))
    return F.translate(last, ",.", ".").try_cast(PRICE)


def parse_price(text, grammar: str = "compat") -> Column:
    if grammar == "compat":
        return compat_price(text)
    if grammar == "strict":
        return strict_price(text)
    raise ValueError(f"unknown price grammar {grammar!r}; expected one of {GRAMMARS}")


def currency_tokens(text) -> Column:
    """All currency tokens of a text, left to right, without overlap."""
    return F.regexp_extract_all(_as_col(text), F.lit(CURRENCY_TOKEN_PATTERN), 0)


def _loose_number_text(token) -> Column:
    digits_commas = F.regexp_replace(_as_col(token), r"[^0-9,]", "")
    last_comma_as_point = F.regexp_replace(digits_commas, r",(?=[^,]*$)", ".")
    number = F.regexp_replace(last_comma_as_point, ",", "")
    return F.when(digits_commas.rlike("[0-9]"), number)


def loose_value(token) -> Column:
    """Loose value of money text: digits and commas only, the last comma as decimal mark.

    NULL when no digit is left.
    """
    return _loose_number_text(token).try_cast("double")


def loose_value_cents(token) -> Column:
    """The loose value rounded half-up to cents, exactly (from its decimal text)."""
    return _loose_number_text(token).try_cast(DecimalType(38, 2))


def digits_commas(token) -> Column:
    """The digits and commas of a token, in order."""
    return F.regexp_replace(_as_col(token), r"[^0-9,]", "")


def money_us(value) -> Column:
    """'R$ 1,234.56': rounded half-up to cents, comma groups thousands, leading '-' if negative."""
    return F.concat(F.lit("R$ "), F.format_number(F.round(_as_col(value), 2), 2))


def money_br(value) -> Column:
    """'R$ 1.234,56': rounded half-up to cents, dot groups thousands, comma before cents."""
    us = F.format_number(F.round(_as_col(value), 2), 2)
    return F.concat(F.lit("R$ "), F.translate(us, ",.", ".,"))


def half_up_mean(total, count) -> Column:
    """Mean of non-negative cent amounts, rounded half-up to cents, computed exactly.

    ``total`` is a sum of prices with two decimals and ``count`` the number of
    summed values; the quotient is taken as an integral division of cents, so
    there is no intermediate rounding.
    """
    total, count = _as_col(total), _as_col(count)
    cents = (total * 100).cast(DecimalType(38, 0))
    doubled = F.call_function("div", cents * 2 + count, count * 2)
    return (doubled.cast(DecimalType(38, 0)) / 100).cast(PRICE)
