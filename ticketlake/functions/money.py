"""Money rules for amounts typed by hand in Brazilian notation.

Answers look like ``R$ 1.234,56``, ``150,50``, ``1.234`` or ``a combinar``.
They become exact ``decimal(18,4)`` amounts; nothing goes through a binary
float on the way.
"""

from __future__ import annotations

from pyspark.sql import Column

from ticketlake.functions.common import as_expr, lit, ref

CURRENCY_SYMBOL = "R$"
# Leading or trailing runs of any Unicode white space, no-break space included.
OUTER_WHITESPACE = r"(?U)^\s+|\s+$"
# Dot-grouped thousands that cannot be read as a decimal point: 1.234,5 or 1.234.567
DOT_GROUPING = r"^-?\d{1,3}((\.\d{3})+,\d+|(\.\d{3}){2,})$"
PLAIN_NUMBER = r"^-?\d+(\.\d+)?$"
PLAIN_NUMBER_GROUP = r"^(-?\d+(?:\.\d+)?)$"
MONEY_TYPE = "decimal(18,4)"


def strip_currency_sql(x: str, symbol: str = CURRENCY_SYMBOL) -> str:
    """Remove every currency symbol, then outer white space; inner spaces stay."""
    return f"regexp_replace(replace({x}, {lit(symbol)}, ''), {lit(OUTER_WHITESPACE)}, '')"


def blank_to_null_sql(x: str) -> str:
    """'' becomes null; other text is unchanged."""
    return f"nullif({x}, '')"


def ungroup_decimal_comma_sql(x: str) -> str:
    """Remove unambiguous dot grouping, then turn every comma into a point.

    Dots go only when the whole text matches ``DOT_GROUPING`` (so a lone
    ``1.234`` keeps its point). The input is bound to a name first, so when
    Catalyst inlines the step into a pushed-down filter the input expression
    is not copied.
    """
    return (f"transform(array({x}), amount -> replace(IF(amount RLIKE {lit(DOT_GROUPING)}, "
            f"replace(amount, '.', ''), amount), ',', '.'))[0]")


def exact_amount_sql(x: str, dtype: str = MONEY_TYPE) -> str:
    """A plain ``-?digits[.digits]`` text as an exact decimal, rounded half up
    in one step by the string-to-decimal cast; too large or other text gives
    null (a non-matching text extracts as '', which does not cast)."""
    scale = int(dtype.split(",")[1].rstrip(")"))
    digits = f"regexp_extract({x}, {lit(PLAIN_NUMBER_GROUP)}, 1)"
    return f"TRY_CAST(TRY_CAST({digits} AS DECIMAL(38,{scale})) AS {dtype.upper()})"


def parse_decimal_comma_sql(x: str, dtype: str = MONEY_TYPE) -> str:
    """Decimal-comma text -> exact amount (dots removed only when they are
    unambiguous thousands separators; a lone ``1.234`` keeps its point)."""
    return exact_amount_sql(ungroup_decimal_comma_sql(x), dtype)


def money_amount_sql(x: str) -> str:
    """Full cleaning: strip symbol and spaces, blank -> null, parse."""
    return parse_decimal_comma_sql(blank_to_null_sql(strip_currency_sql(x)))


def nan_to_null_sql(x: str) -> str:
    """A floating value made load-safe: NaN and infinities become null."""
    d = f"CAST({x} AS DOUBLE)"
    return f"CASE WHEN NOT (isnan({d}) OR abs({d}) = double('Infinity')) THEN {d} END"


# The cleaning of a money answer as steps that each read their input once, for
# staged projection with ``ticketlake.operators.stages.apply_steps``. A blank
# needs no step of its own here: it can never be a plain number.
MONEY_STEPS = [strip_currency_sql, ungroup_decimal_comma_sql, exact_amount_sql]
MONEY_TEXT_STEPS = [strip_currency_sql, blank_to_null_sql]


def strip_currency(c: str) -> Column:
    return as_expr(strip_currency_sql(ref(c)))


def blank_to_null(c: str) -> Column:
    return as_expr(blank_to_null_sql(ref(c)))


def parse_decimal_comma(c: str) -> Column:
    return as_expr(parse_decimal_comma_sql(ref(c)))


def money_amount(c: str) -> Column:
    return as_expr(money_amount_sql(ref(c)))


def nan_to_null(c: str) -> Column:
    return as_expr(nan_to_null_sql(ref(c)))
