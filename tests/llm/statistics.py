"""Pure-Python reference implementation of the text statistics."""

import string
import unicodedata
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

from tests.llm.corpus import split_words


def reference_counts(text):
    words = split_words(text)
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    categories = [
        unicodedata.category(min(char, "\uffff"))
        for char in chars
        if char not in "#*$%&|<>"
    ]
    return SimpleNamespace(
        n_words=len(words),
        word_chars=len(chars),
        n_symbols=len(chars) - len(categories),
        n_capitals=categories.count("Lu"),
        n_exclamations=chars.count("!"),
        n_unusual=sum(category[0] in "SC" for category in categories),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_distinct_words=len(set(words)),
        n_letter_words=sum(
            bool(word.strip(string.digits + string.punctuation)) for word in words
        ),
        n_echoes=sum(prev == curr for prev, curr in pairwise(words)),
        n_repeat_words=len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    )


def reference_ratios(counts):
    smoothed_chars = counts.word_chars + 50
    smoothed_words = counts.n_words + 10
    return {
        "symbols": counts.n_symbols / smoothed_chars,
        "capitals": counts.n_capitals / smoothed_chars,
        "unusual_characters": counts.n_unusual / smoothed_chars,
        "exclamations": counts.n_exclamations / smoothed_chars,
        "words_without_letters": (counts.n_words - counts.n_letter_words)
        / smoothed_words,
        "echoed_words": counts.n_echoes / smoothed_words,
        "reused_words": (counts.n_words - counts.n_distinct_words) / smoothed_words,
        "repeated_passages": counts.n_repeat_words / smoothed_words,
        "repeated_lines": counts.n_dup_lines / (counts.n_lines + 2),
    }


def word_length(counts):
    return (counts.word_chars + 50) / (counts.n_words + 10)
