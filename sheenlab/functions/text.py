"""Text column functions: trimming, punctuation removal, the positive-word flag and word tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fixed positive-word list of the sentiment flag, matched as substrings.
POSITIVE_WORDS = ("love", "like", "amazing", "great", "perfect", "awesome", "wonderful", "excellent")

# Default stop words of the word counts (lower case, compared after lower-casing).
STOP_WORDS = tuple(
    "a an and are as at be but by for from has have i in is it its my of on or so that "
    "the this to was were with".split()
)

# A token: a Unicode letter, digit or '_' followed by letters, digits, '_' or apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020 only)."""
    return F.trim(_col(c), F.lit(" "))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_text(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters, then lower-case (null stays null)."""
    return F.lower(F.regexp_replace(_col(c), r"\p{Punct}", ""))


def contains_any(c: Column | str, words: tuple[str, ...] | list[str]) -> Column:
    """True when the string holds any of the words as a substring; null when the string is null."""
    col = _col(c)
    return reduce(lambda a, b: a | b, [col.contains(w) for w in words])


def positive_flag(text: Column | str, words: tuple[str, ...] | list[str] = POSITIVE_WORDS) -> Column:
    """The sentiment flag: normalised text contains a listed word; never null."""
    return F.coalesce(contains_any(normalize_text(text), words), F.lit(False))


def strip_possessive(token: Column | str) -> Column:
    """Remove a trailing "'s" (the token is already lower-cased)."""
    t = _col(token)
    return F.when(t.endswith("'s"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)


def word_tokens(text: Column | str, stop_words: tuple[str, ...] | list[str] | None = STOP_WORDS) -> Column:
    """Word tokens of a text, lower-cased, trailing "'s" removed, all-digit tokens dropped.

    With ``stop_words`` given, those words are dropped too; pass ``None`` to keep
    them (for forming adjacent pairs).  A null text gives an empty array.
    """
    raw = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    cleaned = F.transform(raw, lambda t: strip_possessive(F.lower(t)))
    kept = F.filter(cleaned, lambda t: ~t.rlike(r"^\p{Nd}+$"))
    if stop_words:
        stops = F.array(*[F.lit(w) for w in stop_words])
        kept = F.filter(kept, lambda t: ~F.array_contains(stops, t))
    return kept


def token_rows(df: DataFrame, text: str, keep: list[str] | None = None,
               stop_words: tuple[str, ...] | list[str] | None = STOP_WORDS) -> DataFrame:
    """One row per word token (column ``term``) of each text, with the ``keep`` columns.

    Same tokens as :func:`word_tokens`, but the cleaning runs as plain column
    expressions after the explode, so it stays inside whole-stage codegen.
    """
    keep = keep or []
    raw = df.select(*keep, F.explode(F.regexp_extract_all(F.col(text), F.lit(TOKEN_PATTERN), 0)).alias("t"))
    term = raw.select(*keep, strip_possessive(F.lower("t")).alias("term"))
    kept = ~F.col("term").rlike(r"^\p{Nd}+$")
    if stop_words:
        kept = kept & ~F.col("term").isin(*stop_words)
    return term.where(kept)
