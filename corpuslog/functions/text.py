"""Column expressions for the text jobs.

All of these are Catalyst expressions evaluated in the JVM; no Python runs per line.  Case mapping
is Spark's ``lower``/``upper``, which follow the full Unicode mappings independent of locale
('ß' upper-cases to 'SS', 'İ' lower-cases to 'i' plus a combining dot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four punctuation marks the text jobs treat specially, in the order they are listed.
PUNCTUATION = (".", ",", ":", ";")

# Longer stop lists are folded over an array, as the generated code would grow with every word.
UNROLLED_WORDS = 200


def punctuation_to_space(col: Column, marks: str = "".join(PUNCTUATION)) -> Column:
    """Replace each punctuation mark by one space; length and other characters unchanged."""
    return F.translate(col, marks, " " * len(marks))


def delete_punctuation(col: Column, marks: str = "".join(PUNCTUATION)) -> Column:
    """Delete every punctuation mark."""
    return F.translate(col, marks, "")


def normalize_text(col: Column, case: str = "lower", punctuation: str = "space") -> Column:
    """Lower- or upper-case text and keep, space out or delete the punctuation marks.

    ``case`` is ``lower``, ``upper`` or ``keep``; ``punctuation`` is ``space``, ``delete`` or ``keep``.
    """
    cased = {"lower": F.lower, "upper": F.upper, "keep": lambda c: c}[case](col)
    if punctuation == "space":
        return punctuation_to_space(cased)
    if punctuation == "delete":
        return delete_punctuation(cased)
    return cased


def stop_list(stop_words: DataFrame, word: str = "word", pos: str = "list_pos") -> list[str]:
    """The stop list in list order, as a Python list; the table is a parameter of a job, not data."""
    return [r[0] for r in stop_words.where(F.col(word).isNotNull()).orderBy(pos).select(word).collect()]


def remove_padded_words(col: Column, words: list[str]) -> Column:
    """For each word in list order, replace every ' word ' (space on both sides) by one space.

    Replacement is case-sensitive and non-overlapping from left to right, so 'x the the y'
    keeps one 'the', and words at the line edge or next to punctuation stay.  For a list of up to
    ``UNROLLED_WORDS`` the fold is a chain of ``replace`` calls on literals, compiled into the stage's
    generated code.
    """
    if len(words) > UNROLLED_WORDS:
        padded = F.split(F.lit("\0".join(f" {w} " for w in words)), "\0")
        return F.aggregate(padded, col, lambda text, word: F.replace(text, word, F.lit(" ")))
    out = col
    for w in words:
        out = F.replace(out, F.lit(f" {w} "), F.lit(" "))
    return out


def split_spaces(col: Column) -> Column:
    """Split on the single space character, keeping every piece, trailing empty ones included."""
    return F.split(col, " ", -1)


def split_spaces_dropping_trailing(col: Column) -> Column:
    """Split on single spaces, dropping empty pieces at the end and keeping inner ones as ''.

    This is the classic JVM ``String.split`` rule: a text made only of spaces gives no piece.
    Trailing spaces are trimmed, then each piece is matched where it starts: at the beginning of a
    non-empty text or right after a space.  One compiled regular expression, with no conditional
    around it (a conditional array under ``explode`` costs several times more).
    """
    return F.regexp_extract_all(F.rtrim(col), F.lit(r"(?:(?<=\A)(?!\z)|(?<= ))[^ ]*"), 0)


def is_blank(col: Column) -> Column:
    """True for null, '' and text made only of space characters (tabs and others are not blank)."""
    return col.isNull() | (F.trim(col) == "")


def contains_all(col: Column, needles: list[str]) -> Column:
    """True when the text holds every needle as a case-sensitive substring, in any order."""
    cond = F.lit(True)
    for needle in needles:
        cond = cond & col.contains(needle)
    return cond


def char_count(col: Column) -> Column:
    """Number of Unicode code points (a combining accent counts on its own)."""
    return F.char_length(col)
