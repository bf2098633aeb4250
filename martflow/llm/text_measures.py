"""Plain measures of a whole text that quality rules and classifiers build on."""

from __future__ import annotations

import numpy as np

from martflow.llm.corpus import BLANKS

SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_upper", "n_digits", "n_exclaims", "n_stops",
)


def repeated_words(words: list) -> tuple[int, int]:
    """How many words lie in a window of three words found twice or more, and how many differ."""
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    kinds, n = len(number), len(words)
    if n < 4:
        return 0, kinds
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * kinds + ids[1:]
    if kinds > 1 << 20:  # keeps the product below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * kinds + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : shift + n - 2] |= again
    return int(covered.sum()), kinds


def measure(text: str) -> tuple[int, ...]:
    """The MEASURES of one text, in order. Words are runs without ASCII white space."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated, kinds = repeated_words(words)
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    of = lambda chars: int(codes[list(chars.encode())].sum())
    return (
        len(text), len(words), len(text) - of(BLANKS), of(SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated, kinds,
        int(codes[65:91].sum()), int(codes[48:58].sum()), of("!"), of(".?"),
    )
