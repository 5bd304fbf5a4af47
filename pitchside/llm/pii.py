"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

A chain of transducers normalizes homoglyphs, spelled-out digits, and words such as "at" and "dot". Each step records
an offset mapping, so matches in the normalized text can be mapped back to the original characters. The original text
is also scanned, so normalization never hides an unobfuscated identifier.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import unique_column_name
from pitchside.llm.texts import sanitize_utf8


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ipv4_address(found: str) -> bool:
    return all(
        len(octet := part.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for part in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


class Detector(NamedTuple):
    """A regex and validator for one kind of PII.

    Group 1 of ``pattern`` captures a candidate. Texts that do not contain the ``clue`` substring are skipped.

    Where present, the pattern's second alternative consumes a run of characters that failed to match. Retrying from
    inside that run would also fail, and would take quadratic time.
    """

    clue: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


DETECTORS = {
    "email": Detector(
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
        ),
        bool,
    ),
    "ip": Detector(
        ".",
        re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++"),
        _is_ipv4_address,
    ),
    "card": Detector("", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card_number),
    "phone": Detector(
        "+",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
PII_KINDS = tuple(DETECTORS)
_PII_PREFILTER = re.compile("[0-9@]")

# Cyrillic and Greek letters and typographic punctuation, paired by position with the ASCII characters they resemble.
_HOMOGLYPHS = "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−·。"
_HOMOGLYPH_REPLACEMENTS = "aeopcyxijsdhlABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX------.."
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_WORD = {
    word: str(digit)
    for words in _DIGIT_WORDS
    for digit, word in enumerate(words.split())
}

_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_BY_WORD)})\\b"
_NUMERAL = f"(?:{_DIGIT_WORD}|[0-9]++)"
# A lookahead on the first two letters and the word length rejects most words before trying all forty digit words.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[index] for word in ('plus', *_DIGIT_BY_WORD)}))}]"
    for index in range(2)
)
_SPELLED_NUMBER = re.compile(
    rf"\b(?=[0-9]|{_NUMBER_WORD_PREFIX}\w{{0,4}}+[ .-])(?:plus )?{_NUMERAL}(?:(?:[ .-]| dot ){_NUMERAL})++",
    re.I,
)
_SPELLED_PART = re.compile(
    rf"(plus) | (dot) |({_DIGIT_WORD})(?:[ -](?={_DIGIT_WORD}))?", re.I
)
_SYMBOL_BY_WORD = {"plus": "+", "dot": ".", **_DIGIT_BY_WORD}
_DIGITS_AND_LETTERS = re.compile(r"\b[OolI]*+[0-9][0-9OolI]*+\b")
_BRACKETED_AT, _BRACKETED_DOT = (
    rf"[\[({{<] ?(?:{symbol}) ?[\])}}>]" for symbol in ("at|@", r"dot|punkt|punto|\.")
)
_BRACKETED_SYMBOL = re.compile(f"(?:({_BRACKETED_AT})|{_BRACKETED_DOT}) ?", re.I)
_OBFUSCATED_DOT = f"(?: dot | ?{_BRACKETED_DOT} ?)"
_BARE_AT = rf" at (?=[\w-]++{_OBFUSCATED_DOT})"
_SPACED_DOMAIN = re.compile(
    rf"(?:{_BARE_AT}|(?: @|@|{_BRACKETED_AT}) ?)([\w-]++)(?:(?:{_OBFUSCATED_DOT}|\.)[\w-]++)++",
    re.I,
)
_SPACED_PART = re.compile(r" (at|@) | dot ", re.I)
_PADDED_SEPARATOR = re.compile(
    rf"(?<![ \t])([ \t]++)(?:at|dot|@|{_BRACKETED_AT}|{_BRACKETED_DOT})([ \t]++)", re.I
)
# Common top-level domains longer than two letters. Country-code TLDs are recognized by their two-letter length.
_GENERIC_TLDS = "com org net edu gov mil int info biz name pro app dev xyz online site tech email example".split()
# English words that often follow "at" in prose and are unlikely to start a domain.
_DETERMINERS = "the this that an another any each every one some which what my your his her its our their".split()

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]


def build_homoglyph_transducer() -> Transducer:
    """Build a transducer that drops invisible characters and maps full-width, styled and non-Latin homoglyphs to ASCII."""
    replacements = {}
    for char in map(chr, range(0x80, 0x20000)):
        if unicodedata.category(char) == "Cf":
            replacements[char] = ""
        elif char.isdecimal():
            replacements[char] = str(unicodedata.decimal(char))
        elif (
            len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            replacements[char] = normalized
    replacements.update(zip(_HOMOGLYPHS, _HOMOGLYPH_REPLACEMENTS, strict=True))
    candidate_pattern = re.compile("[^\x00-\x7fÀ-ÿ]")
    return lambda text: (
        (*match.span(), replacements[match[0]])
        for match in candidate_pattern.finditer(text)
        if match[0] in replacements
    )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits, e.g. ``plus four one 5`` to ``+41 5``.

    A single repeated word, or a lone digit word next to a numeric value, is treated as prose and left unchanged.
    """
    for number in _SPELLED_NUMBER.finditer(text):
        words = re.split("[ .-]", number[0].lower())
        if len(set(words)) > 1 and (
            words[0] == "plus" or not all(map(str.isdigit, words[1:-1]))
        ):
            for part in _SPELLED_PART.finditer(text, *number.span()):
                yield *part.span(), _SYMBOL_BY_WORD.get(
                    part[part.lastindex].lower(), part[0]
                )


def letters_for_digits(text: str) -> Iterator[Edit]:
    """Yield edits that replace digit-like letters in otherwise numeric words, e.g. ``4O1l`` to ``4011``."""
    for match in (
        _DIGITS_AND_LETTERS.finditer(text) if _PII_PREFILTER.search(text) else ()
    ):
        if not match[0].isdigit():
            yield *match.span(), match[0].translate(str.maketrans("OolI", "0011"))


def single_spaces(text: str) -> Iterator[Edit]:
    """Yield edits that collapse whitespace around obfuscated separators, e.g. ``ann  at  example`` to ``ann at example``."""
    for match in (
        _PADDED_SEPARATOR.finditer(text) if "  " in text or "\t" in text else ()
    ):
        yield from (
            (*match.span(group), " ") for group in (1, 2) if match[group] != " "
        )


def _is_likely_domain(found: re.Match) -> bool:
    """Check whether a match is likely to be a domain.

    A space-delimited "at" or "@" also occurs in prose, so it requires a plausible TLD or a second obfuscated dot.
    """
    matched_text = found[0].lower()
    if not matched_text.startswith((" at ", " @ ")):
        return True
    first_label, *other_labels = re.split(
        rf"{_OBFUSCATED_DOT}|\.", matched_text[found.start(1) - found.start() :]
    )
    if any(label in _GENERIC_TLDS for label in other_labels):
        return True
    n_obfuscated_dots = len(re.findall(_OBFUSCATED_DOT, matched_text))
    has_country_tld = any(
        len(label) == 2 and label.isalpha() for label in other_labels
    ) and (n_obfuscated_dots or found[0].islower())
    return first_label not in _DETERMINERS and (
        has_country_tld or n_obfuscated_dots > 1
    )


def spaced_signs(text: str) -> Iterator[Edit]:
    """``ann at example dot it`` to ``ann@example.it``. A bare "at" is prose unless a disguised dot follows."""
    for domain in filter(_is_likely_domain, _SPACED_DOMAIN.finditer(text)):
        yield from (
            (*part.span(), "@" if part[1] else ".")
            for part in _SPACED_PART.finditer(text, *domain.span())
        )


def bracketed_signs(text: str) -> Iterator[Edit]:
    """``ann [at] example(dot)org`` to ``ann@example.org``."""
    last_end = 0
    for match in _BRACKETED_SYMBOL.finditer(text):
        has_leading_space = match.start() > last_end and text[match.start() - 1] == " "
        yield match.start() - has_leading_space, (last_end := match.end()), (
            "@" if match[1] else "."
        )


class RewrittenText:
    """The result of applying one transducer's edits, with an offset mapping back to the source text."""

    def __init__(self, source: str, edits: Iterator[Edit]) -> None:
        parts, self._edits = [], [(0, 0, 0, 0)]
        for start, end, replacement in edits:
            _, last_new_end, _, last_end = self._edits[-1]
            new_start = last_new_end + start - last_end
            parts += source[last_end:start], replacement
            self._edits.append((new_start, new_start + len(replacement), start, end))
        self.text = "".join([*parts, source[self._edits[-1][3] :]])

    def _source_of(self, offset: int) -> tuple[int, int]:
        _, new_end, start, end = self._edits[
            bisect_right(self._edits, offset, key=lambda edit: edit[0]) - 1
        ]
        return (
            (start, end)
            if offset < new_end
            else (end + offset - new_end, end + offset - new_end + 1)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source offsets that correspond to ``text[start:end]``."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (required_substring, pattern, is_valid) in (
        DETECTORS.items() if _PII_PREFILTER.search(text) else ()
    ):
        if required_substring in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if match[1] and is_valid(match[1])
            )


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in ``text``, sorted by kind and then by position."""
    rewrites, normalized = [], text
    for transducer in transducers:
        rewrites.append(RewrittenText(normalized, transducer(normalized)))
        normalized = rewrites[-1].text
    obfuscated_by_span = dict.fromkeys(_detect(text), False)
    for kind, start, end in _detect(normalized) if normalized != text else ():
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        obfuscated_by_span.setdefault((kind, start, end), True)
    spans = [
        Span(*span_key, is_obfuscated)
        for span_key, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def default_transducers() -> list[Transducer]:
    return [
        build_homoglyph_transducer(),
        spelled_digits,
        letters_for_digits,
        single_spaces,
        spaced_signs,
        bracketed_signs,
    ]


def _scan_for_pii(text: Column, transducers: Sequence[Transducer]) -> Column:
    """Return a struct of PII ``spans`` and ``redacted`` text.

    ``redacted`` is null when there are no spans, to avoid serializing unchanged text back to the JVM.
    """
    span_type = pa.struct(
        zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))
    )
    findings_type = pa.struct({"spans": pa.list_(span_type), "redacted": pa.string()})

    def scan_text(value: str) -> tuple[list[Span], str | None]:
        spans = find_spans(value, transducers)
        return spans, _redact(value, spans) if spans else None

    @F.arrow_udf(
        "spans array<struct<kind string, start bigint, end bigint, disguised boolean>>, redacted string"
    )
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(value.as_py()) for value in texts], findings_type)

    return scan_texts(text)


def detect_pii(
    docs: DataFrame,
    transducers: Sequence[Transducer] | None = None,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text`` to ``docs`` in a single pass without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points of the original text, and a
    ``disguised`` flag that is true if it was found only after normalization. Spans are ordered by ``PII_KINDS`` and
    then by position. For a given kind and text version (original or normalized), matches are leftmost and
    non-overlapping, and a match that fails validation is discarded entirely. Overlapping spans are merged for
    redaction and labelled with the kind of the first.

    Texts are scanned in full, in linear time. Null or empty text has no spans and is left unchanged. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through, except that existing columns with either output name are overwritten.
    """
    temp_col = unique_column_name(docs, "findings")
    transducers = default_transducers() if transducers is None else transducers
    scanned = docs.withColumn(temp_col, _scan_for_pii(sanitize_utf8(text), transducers))
    output_columns = {
        "pii_spans": F.col(temp_col).spans,
        "redacted_text": F.coalesce(F.col(temp_col).redacted, F.col(text)),
    }
    return scanned.withColumns(output_columns).drop(temp_col)
