"""Parse cells containing Python list literals, such as ``['a',]`` and ``[1, 2.50, None]``.

Besides quoted strings, such a list may contain unquoted numbers, ``True``, ``False`` and ``None``,
and may have a trailing comma. It is normalized to the standard list format, so loading and
comparison need no special handling. Nested values and other notations remain plain text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgraph.functions import cells
from snapgraph.functions.binding import let
from snapgraph.functions.fixed_point import parse_digits_and_exponent

_CONSTANTS = ("True", "False", "None")

_EXPONENT_PATTERN = r"[eE][+-]?[0-9]{1,2}+"
_FLOAT_PATTERN = rf"(?:[0-9]++\.[0-9]*+|\.[0-9]++)(?:{_EXPONENT_PATTERN})?+|[0-9]++{_EXPONENT_PATTERN}"
_NUMBER_PATTERN = (
    rf"(?:[+-]{cells.WHITESPACE_PATTERN})?+(?:{_FLOAT_PATTERN}|0++|[1-9][0-9]*+)"
)
_ELEMENT_PATTERN = (
    "(?>" + "|".join([cells.STRING_PATTERN, _NUMBER_PATTERN, *_CONSTANTS]) + ")"
)
_LIST_LITERAL_PATTERN = rf"\A\[{cells.WHITESPACE_PATTERN}(?:{_ELEMENT_PATTERN}{cells.WHITESPACE_PATTERN}(?:,{cells.WHITESPACE_PATTERN}|(?=\])))*+\]\z"

# Number of significant digits guaranteed to round-trip through a double.
_SAFE_DIGITS = 15
# Python prints a float in fixed notation if its base-10 exponent is in this range.
_FIXED_NOTATION_EXPONENTS = (-4, 15)


def as_ordinary_list(text: Column) -> Column:
    """Quote every element of a trimmed Python list literal; return null for any other text.

    Only bracketed text that is not already in the standard list format is scanned.
    """

    def quote_element(element: Column) -> Column:
        unquoted = F.when(element.isin(*_CONSTANTS), element).otherwise(
            _format_number(element)
        )
        return F.when(element.rlike("\\A[\"']"), element).otherwise(
            F.format_string('"%s"', unquoted)
        )

    elements = F.transform(
        F.regexp_extract_all(text, F.lit(_ELEMENT_PATTERN), 0), quote_element
    )
    is_literal = (
        text.startswith("[")
        & ~text.rlike(cells.LIST_PATTERN)
        & text.rlike(_LIST_LITERAL_PATTERN)
    )
    return F.when(
        is_literal, F.concat(F.lit("["), F.array_join(elements, ", "), F.lit("]"))
    )


def _format_number(number: Column) -> Column:
    """Format a number as Python prints it: ``+7`` as ``7``, ``-00`` as ``0``, ``.50`` as ``0.5``."""
    sign = F.when(number.startswith("-"), "-").otherwise("")

    def format_with_sign(magnitude: Column) -> Column:
        return (
            F.when(magnitude.rlike("[.eE]"), F.concat(sign, _format_float(magnitude)))
            .when(magnitude.startswith("0"), "0")
            .otherwise(F.concat(sign, magnitude))
        )

    return let(F.ltrim(number, F.lit("+- \t\r\n")), format_with_sign)


def _format_float(magnitude: Column) -> Column:
    def format_digits(parsed: Column) -> Column:
        digits = F.btrim(parsed["digits"], F.lit("0"))
        exponent = F.length(F.ltrim(parsed["digits"], F.lit("0"))) + parsed["power"] - 1

        def digits_after(n_digits: Column) -> Column:
            return F.when(F.length(digits) > n_digits, F.substr(digits, n_digits + 1))

        mantissa = F.concat_ws(".", F.left(digits, F.lit(1)), digits_after(F.lit(1)))
        integer = F.rpad(digits, exponent + 1, "0")
        fraction = F.coalesce(digits_after(exponent + 1), F.lit("0"))
        return (
            F.when(digits == "", "0.0")
            .when(digits == "infinity", "inf")
            .when(
                ~exponent.between(*_FIXED_NOTATION_EXPONENTS),
                F.format_string("%se%+03d", mantissa, exponent),
            )
            .when(
                exponent < 0,
                F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits),
            )
            .otherwise(F.concat_ws(".", integer, fraction))
        )

    n_digits = F.length(
        F.btrim(parse_digits_and_exponent(magnitude)["digits"], F.lit("0"))
    )
    rounded = F.when(
        n_digits > _SAFE_DIGITS, magnitude.cast("double").cast("string")
    ).otherwise(magnitude)
    return let(parse_digits_and_exponent(rounded), format_digits)
