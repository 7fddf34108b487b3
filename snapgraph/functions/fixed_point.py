"""Exact sums of arbitrary-precision decimal numbers.

Spark decimals are limited to 38 digits, and all rows of a column share one scale. This module
splits a number into 18-digit limbs, called *parts*, aligned on the decimal point. The part at
``place`` p has weight ``10 ** (18 * p)`` and the same sign as the number. Parts with the same
place can be aggregated with a regular ``sum``, in any order and over any number of levels, with
headroom for ``10 ** 20`` parts. Carries are propagated only on the final totals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from snapgraph.functions.binding import let

PART_DIGITS = 18

_BASE = 10**PART_DIGITS
_SUM_TYPE = "decimal(38, 0)"
# A total has up to 38 digits, so its carry can extend two places higher.
_CARRY_PLACES = 2


def parse_digits_and_exponent(number: Column) -> Column:
    """Parse a number such as ``-1.25`` or ``3e-7`` into unsigned ``digits`` and a base-10 ``power``."""

    def to_struct(components: Column) -> Column:
        n_decimals = F.length(F.split_part(components[0], F.lit("."), F.lit(2)))
        exponent = F.coalesce(F.get(components, 1).cast("int"), F.lit(0))
        digits = F.translate(components[0], "+-.", "")
        return F.struct(digits.alias("digits"), (exponent - n_decimals).alias("power"))

    return let(F.split(F.lower(number), "e"), to_struct)


def parts(number: Column) -> Column:
    """Split a number into its non-zero parts as (``place``, ``part``) structs; null for null input."""

    def split_into_parts(text: Column, digits: Column, power: Column) -> Column:
        aligned = F.concat(digits, F.repeat(F.lit("0"), F.pmod(power, PART_DIGITS)))
        padded = F.concat(
            F.repeat(F.lit("0"), F.pmod(-F.length(aligned), PART_DIGITS)), aligned
        )
        little_endian_chunks = F.reverse(
            F.regexp_extract_all(padded, F.lit(f".{{{PART_DIGITS}}}"), 0)
        )
        sign = F.when(text.startswith("-"), -1).otherwise(1)

        def build_part(chunk: Column, index: Column) -> Column:
            place = (F.floor(power / PART_DIGITS) + index).cast("int")
            part = (sign * chunk.cast("bigint")).cast(_SUM_TYPE)
            return F.struct(place.alias("place"), part.alias("part"))

        return F.filter(
            F.transform(little_endian_chunks, build_part), lambda x: x["part"] != 0
        )

    return let(
        number,
        lambda text: let(
            parse_digits_and_exponent(text),
            lambda n: split_into_parts(text, n.digits, n.power),
        ),
    )


def format_totals(totals: Column) -> Column:
    """Format per-place totals as a decimal string without redundant leading or trailing zeros.

    ``totals`` is an array of (place, sum of parts) structs with unique places.
    """

    def format_decimal(totals_by_place: Column) -> Column:
        min_place = F.least(F.array_min(F.map_keys(totals_by_place)), F.lit(0))
        max_place = (
            F.greatest(F.array_max(F.map_keys(totals_by_place)), F.lit(0))
            + _CARRY_PLACES
        )
        dense_totals = F.transform(
            F.sequence(min_place, max_place),
            lambda place: F.coalesce(
                F.try_element_at(totals_by_place, place), F.lit(0)
            ),
        )

        def format_with_sign(propagated: Column) -> Column:
            # A negative number borrows past the highest place, so format its negation instead.
            negated = _propagate_carry(F.transform(dense_totals, lambda total: -total))
            negative_text = F.concat(
                F.lit("-"), _insert_decimal_point(negated["digits"], -min_place)
            )
            return F.when(propagated["carry"] < 0, negative_text).otherwise(
                _insert_decimal_point(propagated["digits"], -min_place)
            )

        return let(_propagate_carry(dense_totals), format_with_sign)

    return let(F.map_from_entries(totals), format_decimal)


def _propagate_carry(totals: Column) -> Column:
    """Propagate carries through totals, lowest place first; return ``digits`` and final ``carry``."""

    def add_with_carry(acc: Column, total: Column) -> Column:
        part = F.pmod(total + acc["carry"], F.lit(_BASE))
        carry = ((total + acc["carry"] - part) / _BASE).cast(_SUM_TYPE)
        digits = F.lpad(part.cast("bigint").cast("string"), PART_DIGITS, "0")
        return F.struct(
            carry.alias("carry"), F.concat(digits, acc["digits"]).alias("digits")
        )

    initial = F.struct(
        F.lit(0).cast(_SUM_TYPE).alias("carry"), F.lit("").alias("digits")
    )
    return F.aggregate(totals, initial, add_with_carry)


def _insert_decimal_point(digits: Column, n_decimal_parts: Column) -> Column:
    def format_digits(text: Column) -> Column:
        n_decimals = n_decimal_parts * PART_DIGITS
        integer_digits = F.regexp_replace(
            F.left(text, F.length(text) - n_decimals), r"\A0+(?=.)", ""
        )
        fraction_digits = F.rtrim(F.right(text, n_decimals), F.lit("0"))
        return F.concat_ws(
            ".", integer_digits, F.when(fraction_digits != "", fraction_digits)
        )

    return let(digits, format_digits)


def cast_if_representable(number: Column, data_type: DataType) -> Column:
    """Cast the output of :func:`format_totals` to ``data_type``.

    Integral and decimal types yield null if any digit would be lost; floating-point types yield
    the nearest representable value.
    """
    if not isinstance(data_type, IntegralType | DecimalType):
        return number.cast(data_type)
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    n_decimals = F.length(F.split_part(number, F.lit("."), F.lit(2)))
    return F.when(n_decimals <= scale, number.try_cast(data_type))
