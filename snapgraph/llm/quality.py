"""Filter low-quality documents using thresholds on length and on symbol, stop-word and line ratios.

The rules compile to a single expression of built-in functions, so evaluating a corpus takes only a
scan and a projection. The default thresholds are based on Rae et al., "Scaling Language Models"
(2021), and are relaxed where short documents would violate them by chance.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.binding import let
from snapgraph.llm.support import documents
from snapgraph.llm.support.documents import WHITESPACE_CHARS, WORD_PATTERN


@dataclass(frozen=True)
class Rule:
    """A quality rule that requires ``count``, divided by ``per`` if given, to be within inclusive bounds.

    ``count`` and ``per`` name output columns of :func:`assess_quality`. A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether a document with these counts violates the rule."""
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        out_of_range = (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))
        return F.coalesce(out_of_range, F.lit(False))


MIN_WORDS = 50

# Baseline requirements for every document: a minimum length and at most half of its words repeated.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=MIN_WORDS),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.3),
    Rule("letterless_words", "n_letterless_words", "n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("duplicate_line_chars", "dup_line_chars", "line_chars", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())

REPEAT_WINDOW = 3

_SYMBOL = "[#*$%&|<>]"
_NON_ALPHA_WORD = rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
_BULLET_LINE = r"^\s*+[-*•‣◦▪]"
_POSITION_BITS = 31


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, the counts available to rules, ``failed_rules`` and ``kept``.

    ``n_repeat_words`` counts the words covered by 3-word windows that occur more than once in the
    text. Line counts only include lines that contain a word. All counts are zero for null or empty
    text. Each row is evaluated on its own text, so duplicate rows get the same result. Pass custom
    ``stop_words`` for languages not covered by ``STOP_WORDS``.
    """
    result = _compile_rules(documents.text(), rules, stop_words).alias("verdict")
    return docs.select(documents.doc_id(), result).select(
        "doc_id",
        "verdict.counts.*",
        "verdict.failed_rules",
        (F.size("verdict.failed_rules") == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged. Null and empty texts are too short."""
    return docs.filter(
        F.size(_compile_rules(documents.text(), rules, stop_words)["failed_rules"]) == 0
    )


def _compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Iterable[str]
) -> Column:
    """Compile the rules into a struct of the text's ``counts`` and its ``failed_rules``."""

    def evaluate_rules(counts: Column) -> Column:
        names = F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
        failed_rules = F.filter(
            names.cast("array<string>"), lambda name: name.isNotNull()
        )
        return F.struct(counts.alias("counts"), failed_rules.alias("failed_rules"))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = _word_counts(text, words, stop_words) | _line_counts(lines)
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = let(
        documents.split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )
    return let(counts, evaluate_rules)


def _word_counts(
    text: Column, words: Column, stop_words: Iterable[str]
) -> dict[str, Column]:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    return {
        "n_words": F.size(words),
        "word_chars": _total_chars(words),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(text, F.lit(_NON_ALPHA_WORD)),
        "n_stop_words": _count_if(words, lambda word: word.isin(stop_word_forms)),
        "n_repeat_words": let(_repeated_window_positions(words), _count_covered_words),
    }


def _line_counts(lines: Column) -> dict[str, Column]:
    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    return {
        "n_lines": F.size(lines),
        "line_chars": _total_chars(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "dup_line_chars": _total_chars(lines) - _total_chars(F.array_distinct(lines)),
        "n_bullet_lines": _count_if(lines, lambda line: line.rlike(_BULLET_LINE)),
        "n_ellipsis_lines": _count_if(
            lines, lambda line: line.rlike(r"\.\.\.|…") & ends_with_ellipsis(line)
        ),
    }


def _total_chars(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _repeated_window_positions(words: Column) -> Column:
    """The places, ascending, of the windows that occur more than once.

    Windows are first sorted as plain numbers, a hash above the place. Only those that share a
    hash are spelt out and sorted again, which keeps the result exact.
    """

    def decode_window(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        window = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("words"), position.alias("place"))

    def has_same_hash(left: Column, right: Column) -> Column:
        return F.shiftrightunsigned(left.bitwiseXOR(right), _POSITION_BITS) == 0

    n_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, 1 + offset, n_windows) for offset in range(REPEAT_WINDOW))
    )
    keys = F.transform(
        windows,
        lambda window, position: F.shiftleft(
            F.xxhash64(window), _POSITION_BITS
        ).bitwiseOR(position),
    )
    candidates = F.transform(
        F.array_distinct(_find_adjacent_matches(keys, has_same_hash)), decode_window
    )
    repeated = _find_adjacent_matches(
        candidates, lambda left, right: left["words"] == right["words"]
    )
    return F.sort_array(F.array_distinct(repeated["place"]))


def _find_adjacent_matches(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the items and return both elements of every adjacent pair that satisfies ``is_match``."""

    def match_adjacent(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, F.size(sorted_items))
        return F.zip_with(
            sorted_items, next_items, lambda a, b: F.when(is_match(a, b), F.array(a, b))
        )

    return F.flatten(F.array_compact(let(F.sort_array(items), match_adjacent)))


def _count_covered_words(places: Column) -> Column:
    new_word_counts = F.transform(
        places,
        lambda position, i: F.least(
            position - F.get(places, i - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
