"""Column -> Column text functions.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation.  Patterns are Java regular expressions written to
behave like their Python counterparts:

* Python's ``\\s`` on text is Unicode white space plus the separators
  U+001C..U+001F, so it is ``(?U)[\\s\\x1c-\\x1f]`` here.
* Python's ``.`` stops only at LF, which is Java's ``(?d)`` mode.
* ``trim`` removes only spaces, so stripping uses the white-space class.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's Unicode white space as a Java character class.
WS = r"[\s\x1c-\x1f]"
NOT_WS = r"[^\s\x1c-\x1f]"

# A word of the vectoriser: two or more letters, digits or underscores.
VECTORIZER_TOKEN = r"[\p{L}\p{N}_]{2,}"
# A word: letters, digits and underscores, with an apostrophe kept when it
# stands between two letters (don't, o'clock).
WORD_TOKEN = r"[\p{L}\p{N}_]+(?:(?<=\p{L})'(?=\p{L})[\p{L}\p{N}_]+)*"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_missing(col: Column | str) -> Column:
    """A missing text becomes the empty string."""
    return F.coalesce(_c(col), F.lit(""))


def strip_space(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (Python's ``str.strip()``)."""
    return F.regexp_replace(_c(col), rf"(?U)\A{WS}+|{WS}+\z", "")


def collapse_space(col: Column | str) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(_c(col), rf"(?U){WS}+", " ")


def normalize_case_space(col: Column | str) -> Column:
    """Lower-case, strip both ends, and collapse white-space runs to one space."""
    return collapse_space(strip_space(F.lower(_c(col))))


def strip_tags(col: Column | str) -> Column:
    """Delete each ``<`` up to the nearest ``>`` on the same line.

    No space is inserted and entities are not decoded.
    """
    return F.regexp_replace(_c(col), r"(?d)<.*?>", "")


def strip_urls(col: Column | str) -> Column:
    """Delete every ``http`` and the run of non-white-space that follows it."""
    return F.regexp_replace(_c(col), rf"(?U)http{NOT_WS}+", "")


def ascii_letters_only(col: Column | str) -> Column:
    """Replace every character outside ASCII a-z and A-Z by a space."""
    return F.regexp_replace(_c(col), r"[^a-zA-Z]", " ")


def letters_only(col: Column | str) -> Column:
    """Replace each run of characters that are not letters or underscores by a space."""
    return F.regexp_replace(_c(col), r"[^\p{L}_]+", " ")


def word_chars_only(col: Column | str) -> Column:
    """Replace each run of characters other than letters, letter-like and
    non-decimal numbers and underscores by one space (decimal digits go too)."""
    return F.regexp_replace(_c(col), r"[^\p{L}\p{Nl}\p{No}_]+", " ")


def truncate(col: Column | str, n_chars: int = 5000) -> Column:
    """The first ``n_chars`` characters."""
    return F.substring(_c(col), 1, n_chars)


def line_ends_to_space(col: Column | str) -> Column:
    """Turn each LF and CR into a space."""
    return F.translate(_c(col), "\n\r", "  ")


def space_piece_count(col: Column | str) -> Column:
    """Pieces after splitting on each single space, empty pieces included."""
    return F.size(F.split(_c(col), " ", -1))


def split_spaces(col: Column | str) -> Column:
    """Split on spaces, dropping empty pieces."""
    return F.filter(F.split(_c(col), " ", -1), lambda t: t != "")


def white_space_tokens(col: Column | str) -> Column:
    """The non-empty pieces between runs of Unicode white space, unchanged."""
    return F.filter(F.split(_c(col), rf"(?U){WS}+", -1), lambda t: t != "")


def vectorizer_tokens(col: Column | str) -> Column:
    """Lower-case, then every maximal run of two or more word characters."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(VECTORIZER_TOKEN), F.lit(0))


def word_tokens(col: Column | str) -> Column:
    """Word tokens: runs of letters, digits, underscores and inner apostrophes."""
    return F.regexp_extract_all(_c(col), F.lit(WORD_TOKEN), F.lit(0))


def drop_tokens(tokens: Column | str, words: Iterable[str]) -> Column:
    """Remove every token that is in ``words``; order and repeats are kept."""
    words = list(words)
    if not words:
        return _c(tokens)
    return F.filter(_c(tokens), lambda t: ~t.isin(words))


def drop_short_or_numeric(tokens: Column | str, min_len: int = 3) -> Column:
    """Keep tokens with at least ``min_len`` characters that are not all numeric."""
    return F.filter(_c(tokens), lambda t: (F.length(t) >= min_len) & ~t.rlike(r"^\p{N}+$"))


def ngrams(tokens: Column | str, n: int) -> Column:
    """All runs of ``n`` consecutive tokens, joined by single spaces.

    The ``size >= n`` guard is needed because ``sequence(1, 0)`` counts down.
    """
    t = _c(tokens)
    grams = F.transform(F.sequence(F.lit(1), F.size(t) - n + 1),
                        lambda i: F.array_join(F.slice(t, i, n), " "))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_range(tokens: Column | str, lo: int, hi: int) -> Column:
    """Concatenated n-grams for every n in ``lo..hi``."""
    return F.concat(*[ngrams(tokens, n) for n in range(lo, hi + 1)])


def seeded_bucket(key: Column | str, seed: int = 324, buckets: int = 100) -> Column:
    """Bucket of a key: the first 8 hex digits of MD5('<seed>:<key>') mod ``buckets``.

    It depends on the key alone, so it repeats across runs and partitionings.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def split_of(key: Column | str, train: int = 80, validation: int = 90, seed: int = 324) -> Column:
    """'train' below ``train``, 'validation' below ``validation``, else 'test'."""
    b = seeded_bucket(key, seed)
    return F.when(b < train, "train").when(b < validation, "validation").otherwise("test")
