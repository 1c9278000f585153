"""Text expressions: tokens for search, and spelling fingerprints for clustering."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A token is a maximal run of ASCII letters, ASCII digits or code points >= 128.
TOKEN_PATTERN = r"[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def tokens(text: Column) -> Column:
    """Array of search tokens of ``text`` (ASCII lower-cased, no stemming)."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(TOKEN_PATTERN), 0)


def _latin_base_letters() -> tuple[str, str]:
    """Lower-case Latin letters with diacritics and their base letters.

    Built from the Unicode names, which read "LATIN SMALL LETTER O WITH STROKE";
    decompositions would miss letters with a stroke or hook.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        named = re.match("LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(chr(cp), ""))
        if named:
            src.append(chr(cp))
            dst.append(named[1].lower())
    return "".join(src), "".join(dst)


ACCENTED, BASE_LETTERS = _latin_base_letters()


def fold_accents(text: Column) -> Column:
    """Map lower-case Latin letters with diacritics to their base letters."""
    return F.translate(text, ACCENTED, BASE_LETTERS)


def fingerprint(text: Column, n: int = 2) -> Column:
    """Character n-gram fingerprint of a spelling.

    Lower-case, fold accents, keep only letters and digits, then join the
    sorted distinct n-character substrings; a cleaned string shorter than n is
    its own fingerprint.  Case, spaces and punctuation therefore never split a
    group of spellings.
    """
    cleaned = F.regexp_replace(fold_accents(F.lower(text)), r"[^\p{L}\p{N}]", "")
    grams = F.transform(F.sequence(F.lit(1), F.length(cleaned) - (n - 1)), lambda i: F.substring(cleaned, i, n))
    joined = F.array_join(F.array_sort(F.array_distinct(grams)), "")
    return F.when(text.isNull(), F.lit(None)).when(F.length(cleaned) < n, cleaned).otherwise(joined)
