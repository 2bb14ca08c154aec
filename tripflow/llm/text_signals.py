"""Text quality signals computed with built-in Spark functions only."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.llm.frames import WORD_PATTERN, let

REPEAT_WINDOW_WORDS = 8

_SYMBOL = r"[#*$%&|<>]"
_PLAIN_WORD = (
    r"""["'(¿¡«“„]?+\p{L}[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}'’-]*+[.,;:!?")»”…。，]?+"""
)
_PLAIN_WORDS = rf"(?<!\S)(?:{_PLAIN_WORD}(?:\s++|\z))++"
_ALL_CAPS_WORD = r"(?<!\S)\p{Lu}{2,}+\p{P}*+(?!\S)"
_SYMBOL_RUN = r"[!?#*$%&|<>~^=_+]{2,}+"
_SENTENCE_END = r"""[\p{L}\p{N}\p{M}\p{Pe}][.!?…。！？।][\p{Pf}\p{Pe}"']?\z"""
_SHORT_WORD_CHARS = 3


def text_signals(text: Column) -> Column:
    """Return a struct of quality counts for a non-null text. All counts are 0 for an empty text.

    Words are delimited by ASCII whitespace, and lines by ``\\n``.

    ``n_words``, ``word_chars``
        Number of words, and their total length in code points.
    ``n_symbols``
        Number of characters from the set ``#*$%&|<>``.
    ``n_lines``, ``n_dup_lines``, ``n_sentence_lines``
        Number of non-blank lines; of those, duplicates of an earlier line and lines that end
        with terminal punctuation.
    ``n_repeat_words``
        Number of words covered by repeated eight-word windows, including the first occurrence.
    ``n_plain_words``, ``n_shouted_words``, ``n_little_words``
        Number of alphabetic words with at most a leading capital and one trailing punctuation
        mark; all-caps words; and plain words of up to three characters, a language-agnostic proxy
        for stop words.
    ``n_mark_runs``
        Number of symbol runs such as ``!!`` or ``###``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most words are plain, so stripping them leaves little text for the other patterns to scan.
    remainder = F.regexp_replace(text, _PLAIN_WORDS, "")

    def has_terminal_punctuation(line: Column) -> Column:
        return F.substring(F.rtrim(line, F.lit(" \t\r")), -3, 3).rlike(_SENTENCE_END)

    def compute_signals(words: Column, lines: Column, remainder: Column) -> Column:
        short_words = F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_CHARS)
        n_short_non_plain = F.regexp_count(
            remainder, F.lit(rf"(?<!\S)\S{{1,{_SHORT_WORD_CHARS}}}+(?!\S)")
        )
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(remainder, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(F.filter(lines, has_terminal_punctuation)),
            "n_plain_words": F.size(words)
            - F.regexp_count(remainder, F.lit(WORD_PATTERN)),
            "n_shouted_words": F.regexp_count(remainder, F.lit(_ALL_CAPS_WORD)),
            "n_little_words": F.size(short_words) - n_short_non_plain,
            "n_mark_runs": F.regexp_count(remainder, F.lit(_SYMBOL_RUN)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    parts = F.struct(
        words.alias("words"), lines.alias("lines"), remainder.alias("rest")
    )
    return let(
        parts,
        lambda parts: compute_signals(parts["words"], parts["lines"], parts["rest"]),
    )


def _count_repeated_words(words: Column) -> Column:
    def get_window_text(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_WORDS))

    n_windows = F.size(words) - REPEAT_WINDOW_WORDS + 1
    windows = F.transform(F.sequence(F.lit(1), n_windows), get_window_text)
    n_covered = let(let(windows, _repeated_window_starts), _count_covered_words)
    # Most texts have no repeats, and checking hashes is much cheaper than sorting the windows.
    may_repeat = (
        F.size(F.array_distinct(F.slice(_window_hashes(words), 1, n_windows)))
        < n_windows
    )
    return F.when(n_windows < 2, 0).when(may_repeat, n_covered).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling the window width."""

    def double_width(hashes: Column, width: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            return F.transform(
                halves, lambda half, i: F.xxhash64(half, F.get(halves, i + width))
            )

        return let(hashes, hash_pairs)

    return reduce(double_width, (1, 2, 4), words)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of windows that occur more than once, in ascending order."""
    indexed_windows = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
    )

    def find_adjacent_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: window["text"].isin(
                F.get(sorted_windows, i - 1)["text"],
                F.get(sorted_windows, i + 1)["text"],
            ),
        )

    return F.sort_array(
        let(F.sort_array(indexed_windows), find_adjacent_duplicates)["at"]
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ascending ``starts``, counting overlaps once."""
    width = F.lit(REPEAT_WINDOW_WORDS)
    word_counts = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
