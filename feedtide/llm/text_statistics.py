"""Surface statistics for text quality filtering in any language with whitespace-delimited words."""

import sys
import unicodedata
from functools import partial
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from feedtide.llm.batches import make_row_udf

_UNSEEN, _LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(7)

# Sentence-ending punctuation, and the other punctuation common in prose.
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_PROSE_MARKS = {*_SENTENCE_ENDS, *",;:'’‘“«()-–—¿¡、，"}

_SHORT_WORD_LENGTH = 3
_DIVERSITY_WINDOW = 100


class Statistics(NamedTuple):
    """Text statistics. Shares are in [0, 1]; word variety is per 100 words to avoid length bias."""

    characters: float = 0.0
    words: float = 0.0
    words_per_line: float = 0.0
    mean_word_length: float = 0.0
    longest_word: float = 0.0
    short_word_share: float = 0.0
    word_variety: float = 0.0
    stutter_share: float = 0.0
    letter_share: float = 0.0
    upper_case_share: float = 0.0
    digit_share: float = 0.0
    punctuation_share: float = 0.0
    symbol_share: float = 0.0
    repeated_line_share: float = 0.0
    finished_line_share: float = 0.0


def text_statistics(text: Column | str) -> Column:
    """Return a `Statistics` struct for the full text. All fields are 0 for null or blank text."""
    fields = ", ".join(f"{name}: double" for name in Statistics._fields)
    return make_row_udf(
        partial(_compute_statistics, _CharacterClassCounter()), f"struct<{fields}>"
    )(text)


class _CharacterClassCounter:
    """Counts characters by class, classifying each code point only once per task."""

    def __init__(self) -> None:
        self._kinds = None

    def count(self, text: str) -> list[int]:
        if self._kinds is None:
            self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self._kinds.take(code_points)
        if not kinds.all():
            for code_point in np.unique(code_points[kinds == _UNSEEN]).tolist():
                self._kinds[code_point] = _classify_character(chr(code_point))
            kinds = self._kinds.take(code_points)
        return np.bincount(kinds, minlength=_SYMBOL + 1).tolist()


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_MARKS else _SYMBOL


def _compute_statistics(kinds: _CharacterClassCounter, text: str | None) -> Statistics:
    words = (text or "").split()
    if not words:
        return Statistics()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    windows = range(0, len(words), _DIVERSITY_WINDOW)
    num_distinct = sum(
        len(set(words[start : start + _DIVERSITY_WINDOW])) for start in windows
    )
    counts = kinds.count(text)
    num_non_space = len(text) - counts[_SPACE]
    num_letters = counts[_LOWER] + counts[_UPPER]
    return Statistics(
        characters=len(text),
        words=len(words),
        words_per_line=len(words) / len(lines),
        mean_word_length=num_non_space / len(words),
        longest_word=int(lengths.max()),
        short_word_share=np.count_nonzero(lengths <= _SHORT_WORD_LENGTH) / len(words),
        word_variety=num_distinct / len(words),
        stutter_share=sum(map(eq, words, words[1:])) / len(words),
        letter_share=num_letters / num_non_space,
        upper_case_share=counts[_UPPER] / max(num_letters, 1),
        digit_share=counts[_DIGIT] / num_non_space,
        punctuation_share=counts[_PUNCTUATION] / num_non_space,
        symbol_share=counts[_SYMBOL] / num_non_space,
        repeated_line_share=1 - len(set(lines)) / len(lines),
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / len(lines),
    )
