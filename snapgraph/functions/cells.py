"""Parse export cells into cleaned text, list items, IDs, amounts and edit timestamps.

A cell is a *list* if it holds quoted strings in square brackets; a missing or blank cell is the
empty list. Anything else is *plain* text and counts as one item.

Every function takes the name of a string column. The expressions are built as SQL because a
registry has dozens of columns, and one parsed expression per column is far cheaper to plan than
the hundreds of JVM calls that the Column API would need.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgraph.functions.text import WHITESPACE, quote_name, quote_text

# Strings that represent null in spreadsheet exports. Matched exactly, before trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ITEM_SEPARATOR = ", "

WHITESPACE_PATTERN = r"[ \t\r\n]*"
_ESCAPE_PATTERN = r"""\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4}"""
STRING_PATTERN = rf"""(?:"(?:[^"\\\r\n]+|{_ESCAPE_PATTERN})*+"|'(?:[^'\\\r\n]+|{_ESCAPE_PATTERN})*+')"""
LIST_PATTERN = rf"\A\[{WHITESPACE_PATTERN}(?:{STRING_PATTERN}{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}{STRING_PATTERN}{WHITESPACE_PATTERN})*+)?\]\z"
_LIST_PATTERN_SQL = quote_text(LIST_PATTERN)

# Fast path: most lists are double-quoted, with no escapes, padding or empty items. Their items
# can be extracted directly, which is several times faster than invoking a JSON parser.
_SIMPLE_STRING_PATTERN = r'"[!#-\[\]-~][^"\\\r\n]*(?<=[!-~])"'
_SIMPLE_LIST_PATTERN_SQL = quote_text(
    rf"\A\[{_SIMPLE_STRING_PATTERN}(?:, ?{_SIMPLE_STRING_PATTERN})*+\]\z"
)

_ID_PATTERN_SQL = quote_text(r"\A([+-]?[0-9]{1,18})(?:\.0+)?\z")
_AMOUNT_PATTERN_SQL = quote_text(r"\A[0-9]{1,15}(?:\.[0-9]{1,2})?\z")
_DECIMAL_PATTERN = r"(?=\.?[0-9])(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]*)(?:\.[0-9]*)?"
_NUMBER_PATTERN = (
    rf"\A(?:[+-]?\$?|\$[+-]){_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]{{1,3}})?\z"
)
_EDIT_TIME_PATTERN_SQL = quote_text(
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)

_WHITESPACE_SQL = quote_text(WHITESPACE)
_NULL_TOKENS_SQL = ", ".join(map(quote_text, NULL_TOKENS))


def _clean_sql(cell: str) -> str:
    """Build SQL that cleans a cell, skipping the slow trim when both ends are visible ASCII."""
    last_byte = f"substring(binary({cell}), -1)"
    return f"""CASE
        WHEN {cell} IN ({_NULL_TOKENS_SQL}) THEN NULL
        WHEN {cell} >= '!' AND {cell} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'
            THEN {cell}
        ELSE btrim({cell}, {_WHITESPACE_SQL}) END"""


_PARSED_ITEMS_SQL = f"""array_remove(transform(
    from_json(cell, 'array<string>', map('allowUnquotedControlChars', 'true')),
    item -> btrim(item, {_WHITESPACE_SQL})), '')"""


def _if_list_sql(text: str, if_list: str, if_plain: str) -> str:
    """Build SQL that branches on list vs. plain text, evaluating ``text`` once as ``cell``."""
    return f"""transform(array({text}), cell -> CASE
        WHEN cell IS NULL OR cell = '' THEN array()
        WHEN cell RLIKE {_LIST_PATTERN_SQL} THEN {if_list}
        ELSE {if_plain} END)[0]"""


def _simple_list_items_sql(cell: str) -> str:
    return f"""if(contains({cell}, '",'),
        regexp_extract_all({cell}, '"([^"]+)"', 1),
        array(string(substring(binary({cell}), 3, octet_length({cell}) - 4))))"""


def _items_sql(cell: str, cleaned: bool = False) -> str:
    fallback = _if_list_sql(
        cell if cleaned else _clean_sql(cell), _PARSED_ITEMS_SQL, "array(cell)"
    )
    return f"if({cell} RLIKE {_SIMPLE_LIST_PATTERN_SQL}, {_simple_list_items_sql(cell)}, {fallback})"


def _display_sql(cell: str) -> str:
    return f"array_join({_items_sql(cell)}, {quote_text(ITEM_SEPARATOR)})"


def _canonical_values_sql(cells: str) -> str:
    fallback = _if_list_sql(
        _clean_sql("raw"), f"sort_array({_PARSED_ITEMS_SQL})", "array('', cell)"
    )
    fast_path = f"sort_array({_simple_list_items_sql('raw')})"
    return f"transform(array({cells}), raw -> if(raw RLIKE {_SIMPLE_LIST_PATTERN_SQL}, {fast_path}, {fallback}))"


def _differ_sql(left: str, right: str) -> str:
    canonical_pair = _canonical_values_sql(f"{left}, {right}")
    return f"""CASE WHEN {left} <=> {right} THEN false
        ELSE exists(array({canonical_pair}), sides -> sides[0] <> sides[1]) END"""


def clean(column: str) -> Column:
    """Convert null tokens to null and trim other text. Whitespace-only cells become ``''``."""
    return F.expr(_clean_sql(quote_name(column)))


def items(column: str, *, cleaned: bool = False) -> Column:
    """Return a cell's trimmed, non-empty items, preserving order and duplicates. Never null.

    Set ``cleaned`` for text already processed by :func:`clean`: a padded ``NA`` survives
    cleaning, and must not be treated as a null token afterwards.
    """
    return F.expr(_items_sql(quote_name(column), cleaned))


def is_plain(column: str, *, cleaned: bool = False) -> Column:
    """Return whether a cell holds non-list text. Never null. See :func:`items` for ``cleaned``."""
    cell = quote_name(column)
    text = cell if cleaned else _clean_sql(cell)
    is_plain_sql = f"exists(array({text}), cell -> cell <> '' AND NOT cell RLIKE {_LIST_PATTERN_SQL})"
    return F.expr(
        f"if({cell} RLIKE {_SIMPLE_LIST_PATTERN_SQL}, false, coalesce({is_plain_sql}, false))"
    )


def display(column: str) -> Column:
    """Format a cell for display as a comma-separated string of its items."""
    return F.expr(_display_sql(quote_name(column)))


def clean_each(column: str) -> Column:
    """Apply :func:`clean` to every cell in an array column."""
    return F.expr(f"transform({quote_name(column)}, raw -> {_clean_sql('raw')})")


def display_each(column: str) -> Column:
    """Apply :func:`display` to every cell in an array column."""
    return F.expr(f"transform({quote_name(column)}, raw -> {_display_sql('raw')})")


def canonical_values(*columns: str) -> Column:
    """Return one canonical array per column; arrays match exactly when the cells are equivalent.

    A list yields its sorted items. Plain text is prefixed with a ``''`` sentinel, which no list
    contains, so that ``A`` and ``["A"]`` remain distinct.
    """
    return F.expr(_canonical_values_sql(", ".join(map(quote_name, columns))))


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 digest of :func:`canonical_values` as a compact content-based shuffle key."""
    return F.unhex(F.sha2(F.to_json(canonical_values(*columns)), 256))


def raw_text_digest(*columns: str) -> Column:
    """Return a SHA-256 digest of the raw cells, truncated to 128 bits. Skips cleaning and parsing."""
    length_prefixed = (
        f"coalesce(octet_length({cell}), -1), {cell}"
        for cell in map(quote_name, columns)
    )
    return F.expr(
        f"unhex(left(sha2(concat_ws(' ', {', '.join(length_prefixed)}), 256), 32))"
    )


def values_differ(left: str, right: str) -> Column:
    """Return whether two cells differ in canonical value. Identical text is never parsed."""
    return F.expr(_differ_sql(quote_name(left), quote_name(right)))


def differing_columns(pairs: Mapping[str, tuple[str, str]]) -> Column:
    """Return the names of the column pairs for which :func:`values_differ` holds, in input order."""
    if not pairs:
        return F.array().cast("array<string>")
    quoted = {
        quote_text(name): tuple(map(quote_name, pair)) for name, pair in pairs.items()
    }
    all_identical = " AND ".join(f"{a} <=> {b}" for a, b in quoted.values())
    entries = ", ".join(
        f"struct({n} AS name, {a} AS a, {b} AS b)" for n, (a, b) in quoted.items()
    )
    differing = (
        f"filter(array({entries}), pair -> {_differ_sql('pair.a', 'pair.b')}).name"
    )
    return F.expr(f"if({all_identical}, array(), {differing})")


def valid_id(column: str) -> Column:
    """Parse an ID cell (``7``, ``007``, ``+7.0``) as an integer, or return null if invalid."""
    cell = quote_name(column)
    digits = f"regexp_extract({_clean_sql(cell)}, {_ID_PATTERN_SQL}, 1)"
    digits_only_pattern = quote_text(r"\A[0-9]{1,18}\z")
    return F.expr(
        f"try_cast(if({cell} RLIKE {digits_only_pattern}, {cell}, nullif({digits}, '')) AS bigint)"
    )


def amount(column: str) -> Column:
    """Parse a monetary amount such as ``$1,250.50``, or return null if invalid."""
    stripped = f"replace(replace({_clean_sql(quote_name(column))}, '$', ''), ',', '')"
    return F.expr(
        f"try_cast(if({stripped} RLIKE {_AMOUNT_PATTERN_SQL}, {stripped}, NULL) AS decimal(18, 2))"
    )


def normalize_number(text: Column) -> Column:
    """Strip ``$`` and commas from a number such as ``-$1,250.125`` or ``1.5E9``; null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), F.translate(text, "$,", ""))


def edit_time(column: str) -> Column:
    """Parse a timestamp in ``M/D/YYYY H:MM`` format, or return null if invalid."""
    text = _clean_sql(quote_name(column))
    iso = f"regexp_replace({text}, {_EDIT_TIME_PATTERN_SQL}, '$3-$1-$2 $4')"
    return F.expr(
        f"try_cast(if({text} RLIKE {_EDIT_TIME_PATTERN_SQL}, {iso}, NULL) AS timestamp_ntz)"
    )


def escape_null_tokens(text: Column) -> Column:
    """Undo :func:`clean`: pad cleaned text that would otherwise be read as a null token."""
    return F.when(text.isin(*NULL_TOKENS), F.concat(text, F.lit(" "))).otherwise(text)
