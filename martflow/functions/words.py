"""Splitting search phrases into words, on the JVM with regular expressions.

Words are maximal runs of letters and digits outside the Han script, lower-cased, and
Han text. Without a dictionary each Han character is a word, and combining marks belong to
the run that they follow. With one, a Han run is segmented from the left by taking the
longest dictionary word at each position, else a single character, so segments never
overlap, and marks separate words.
"""

from __future__ import annotations

from collections.abc import Iterable

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and decimal digits that are not Han characters.
NON_HAN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]"
NON_HAN_RUN = NON_HAN + "+"
MARKED_RUN = NON_HAN + r"[\p{M}" + NON_HAN + "]*"
HAN_CHAR = r"\p{IsHan}"
_HAN_ONLY = regex.compile(r"^\p{Han}+$")


def word_pattern(dictionary: Iterable[str] | None = None) -> str:
    """The regular expression whose successive matches are the words of a phrase.

    Java regex alternation takes the first alternative that matches, so dictionary
    words are listed longest first; each is quoted literally.
    """
    if dictionary is None:
        return f"{MARKED_RUN}|{HAN_CHAR}"
    words = sorted({w for w in dictionary if w and _HAN_ONLY.match(w)}, key=lambda w: (-len(w), w))
    alternatives = [NON_HAN_RUN] + [r"\Q" + w + r"\E" for w in words] + [HAN_CHAR]
    return "|".join(alternatives)


def split_words(text: Column, dictionary: Iterable[str] | None = None) -> Column:
    """Array of the words of ``text`` in order; an empty array when there are none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(word_pattern(dictionary)), 0)
    return F.transform(found, lambda w: F.lower(w))
