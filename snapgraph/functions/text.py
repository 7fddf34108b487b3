"""String helpers that handle Unicode whitespace; Spark's built-in ``trim`` strips only U+0020."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

SHORT_SHA_LENGTH = 7


def quote_name(name: str) -> str:
    """Quote a column name so that dots, spaces and slashes in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each internal run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def short_sha(commit_sha: Column | str) -> Column:
    """Abbreviate a commit hash."""
    return F.substring(commit_sha, 1, SHORT_SHA_LENGTH)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names_or_empty = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names_or_empty).cast("array<string>"), "")
