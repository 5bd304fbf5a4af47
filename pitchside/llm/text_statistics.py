"""Per-text statistics shared by the quality classifier and the quality rules."""

import operator
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName
from pitchside.llm.texts import WHITESPACE, sanitize_utf8

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_exclamations",
    "n_unusual",
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_letter_words",
    "n_echoes",
    "n_repeat_words",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_CHAR_CLASSES = _ORDINARY, _SPACE, _SYMBOL, _CAPITAL, _EXCLAMATION, _UNUSUAL = range(6)
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()


def _classify_char(char: str) -> int:
    for members, char_class in (
        (WHITESPACE, _SPACE),
        (SYMBOLS, _SYMBOL),
        ("!", _EXCLAMATION),
    ):
        if char in members:
            return char_class
    category = unicodedata.category(char)
    return (
        _CAPITAL if category == "Lu" else _UNUSUAL if category[0] in "SC" else _ORDINARY
    )


def _word_ngrams(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    return zip(*[islice(words, shift, None) for shift in range(REPEAT_WINDOW)])


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    """Count the words covered by a repeated n-gram.

    Only n-grams with a duplicate hash are stored and compared, so a long text needs eight bytes per word here.
    """
    hashes = np.fromiter(map(hash, _word_ngrams(words)), np.int64)
    sorted_hashes = np.sort(hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    is_candidate = np.isin(hashes, duplicate_hashes)
    counts = Counter(compress(_word_ngrams(words), is_candidate.tolist()))
    starts = np.flatnonzero(is_candidate)[
        [
            counts[ngram] > 1
            for ngram in compress(_word_ngrams(words), is_candidate.tolist())
        ]
    ]
    return int(np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW).sum())


def _compute_text_counts(text: str, char_class_table: np.ndarray) -> dict[str, int]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        char_class_table.take(code_points, mode="clip"), minlength=len(_CHAR_CLASSES)
    ).tolist()
    return {
        "n_words": len(words),
        "word_chars": len(text) - class_counts[_SPACE],
        "n_symbols": class_counts[_SYMBOL],
        "n_capitals": class_counts[_CAPITAL],
        "n_exclamations": class_counts[_EXCLAMATION],
        "n_unusual": class_counts[_UNUSUAL],
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_distinct_words": len(set(words)),
        "n_letter_words": len(data.translate(None, _NON_LETTER_BYTES).split()),
        "n_echoes": sum(map(operator.eq, words, islice(words, 1, None))),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the whole text. All counts are 0 for null or empty text.

    - ``word_chars``: code points in words. ``n_symbols``: those in ``SYMBOLS``. ``n_unusual``: other symbols,
      control characters and all code points above U+FFFF.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_letter_words``: words that contain a character other than ASCII digits and punctuation.
    - ``n_echoes``: words equal to the previous word.
    - ``n_repeat_words``: words in an 8-gram that occurs more than once, including its first occurrence.
    """
    char_class_table = np.array(
        [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
    )
    counts_type = pa.struct([(name, pa.int64()) for name in COUNT_FIELDS])

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_counts(value.as_py(), char_class_table) for value in texts],
            counts_type,
        )

    return compute_counts(sanitize_utf8(text))


def text_quality_ratios(counts: Column) -> dict[str, Column]:
    """Return a ratio between 0 and 1 for each signal of low-quality text.

    Denominators are smoothed by adding a few ordinary words, so that a single capital letter does not give a one-word
    text a high ratio.
    """
    chars = counts.word_chars + 50
    words = counts.n_words + 10
    lines = counts.n_lines + 2
    return {
        "symbols": counts.n_symbols / chars,
        "capitals": counts.n_capitals / chars,
        "unusual_characters": counts.n_unusual / chars,
        "exclamations": counts.n_exclamations / chars,
        "words_without_letters": (counts.n_words - counts.n_letter_words) / words,
        "echoed_words": counts.n_echoes / words,
        "reused_words": (counts.n_words - counts.n_distinct_words) / words,
        "repeated_passages": counts.n_repeat_words / words,
        "repeated_lines": counts.n_dup_lines / lines,
    }


def mean_word_length(counts: Column) -> Column:
    """Return the mean number of code points per word, with the same smoothing as ``text_quality_ratios``."""
    return (counts.word_chars + 50) / (counts.n_words + 10)
