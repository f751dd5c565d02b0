"""Word extraction expressions.

A word is what survives three steps applied to a text: ASCII letters are
lower-cased and everything but a-z and white space is deleted; the letter
sequences of a crude stemmer are deleted wherever they occur; the rest is split
on white space and pieces shorter than three letters are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII upper-case letters and their lower-case images (nothing else is case-mapped).
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# Letter sequences the stemmer deletes anywhere in a word, in one left-to-right pass.
AFFIXES = ("ly", "ed", "ing", "ness")

# White space kept by cleaning and used to split words: space, tab, newline, carriage return.
WHITESPACE_CLASS = r"[ \t\n\r]"

MIN_WORD_LENGTH = 3

_NOT_KEPT = r"[^a-z \t\n\r]"
_AFFIX_PATTERN = "|".join(AFFIXES)


def clean_text(text: Column) -> Column:
    """Map A-Z to a-z, then delete every character but a-z and white space."""
    return F.regexp_replace(F.translate(text, UPPER_ASCII, LOWER_ASCII), _NOT_KEPT, "")


def strip_affixes(cleaned: Column) -> Column:
    """Delete every non-overlapping ly, ed, ing and ness, scanning once from the left.

    Text produced by a deletion is not scanned again, so this is not idempotent
    (``elyd`` becomes ``ed``); apply it exactly once.
    """
    return F.regexp_replace(cleaned, _AFFIX_PATTERN, "")


def normalise_word(word: Column) -> Column:
    """Normalise a query word like post text; empty results become null."""
    squeezed = F.regexp_replace(strip_affixes(clean_text(word)), WHITESPACE_CLASS, "")
    return F.when(F.length(squeezed) > 0, squeezed)


def kept_words(stripped: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Array of the words of a stripped text, in order, repeats kept."""
    pieces = F.split(stripped, WHITESPACE_CLASS + "+")
    return F.filter(pieces, lambda w: F.length(w) >= min_length)


def post_word_array(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Clean, stem and split a text into its array of kept words."""
    return kept_words(strip_affixes(clean_text(text)), min_length)


def compat_word_array(value: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Words as the original comma-splitting extractor produced them from raw JSON.

    The text is comma-split piece 5 of the raw message, so it ends at the first
    comma of the post text and JSON escapes stay undecoded.  After cleaning and
    stemming, every ``text`` and then every pair of spaces is deleted, and the
    result is split on single spaces.
    """
    piece = F.get(F.split(value, ","), 5)
    scrubbed = F.replace(F.replace(strip_affixes(clean_text(piece)), F.lit("text"), F.lit("")),
                         F.lit("  "), F.lit(""))
    return F.filter(F.split(scrubbed, " "), lambda w: F.length(w) >= min_length)
