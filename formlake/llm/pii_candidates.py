"""Generate candidate PII spans from text and extract their format and context features."""

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


PII_KINDS = ("email", "ip", "card", "phone", "national_id")
NOT_DIGITS = regex.compile("[^0-9]+")
DIGITS = regex.compile("[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in DIGITS.findall(value)]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = NOT_DIGITS.sub("", value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(NOT_DIGITS.sub("", value)) <= 15


# Unambiguous formats, each paired with a validator. The lookbehinds don't affect the results: they
# skip start positions that cannot match, which would take quadratic time on a long word.
STRICT_FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (
        regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _has_valid_octets,
    ),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}

# Loose formats: obfuscated or non-ASCII email addresses, IPv6, and sequences of digit groups.
AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
DOMAIN = regex.compile(rf"(?i){AT}[\w-]{{1,63}}+(?P<label>{DOT}[\w-]{{1,63}}+){{1,5}}")
LOCAL_PART = regex.compile(r"(?r)[\w.%+-]{1,64}")
COLON_GROUPS = regex.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
)
DIGIT_CHAIN = regex.compile(r"(?P<group>[0-9]++)(?:[ ().-]{1,2}+(?P<group>[0-9]++))*+")
# Valid digit counts for each numeric kind, and the maximum number of digit groups in a candidate.
DIGIT_COUNTS = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
MAX_GROUPS = 6
# Prefilter: text that doesn't match this has no candidates and no strict matches.
PII_HINT_PATTERN = r"(?i)[0-9@]|[\[(](at|dot)[\])]| dot |:[a-f]*:"
EMAIL_HINT_PATTERN = regex.compile(r"(?i)@|[\[(](?:at|dot)[\])]| dot ")

# Context words that indicate each PII kind, and those that indicate a non-PII number.
CUE_WORDS = {
    "email": ("email", "mail", "contact", "write", "reach", "courriel", "correo"),
    "ip": ("ip", "address", "host", "server", "client", "login", "ping"),
    "card": ("card", "credit", "debit", "visa", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "security", "taxpayer", "insurance"),
}
NON_PII_CUE_WORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "sku",
    "ref",
    "total",
    "date",
    "part",
    "build",
)
CONTEXT_CHARS = 40
LETTERS = regex.compile(r"\p{L}+")
DATE = regex.compile(
    r"(?:19|20)\d\d([.-])[01]\d\1[0-3]\d|[0-3]\d([.-])[0-3]\d\2(?:19|20)\d\d"
)
NUMBER_BEFORE = regex.compile(r"(?r)[0-9][ ().,-]{1,2}")
NUMBER_AFTER = regex.compile(r"[ ().,-]{1,2}[0-9]")


def find_strict_spans(text: str) -> list[Span]:
    """Return the validated leftmost matches of each strict format. Spans of the same kind don't overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_FORMATS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans, one for each plausible combination of boundaries and kind."""
    if EMAIL_HINT_PATTERN.search(text):
        yield from _find_address_candidates(text)
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in COLON_GROUPS.finditer(text))
    for chain in DIGIT_CHAIN.finditer(text):
        groups = chain.spans("group")
        for i in range(len(groups)):
            yield from _find_numeric_candidates(text, groups[i : i + MAX_GROUPS])


def _find_address_candidates(text: str) -> Iterator[Span]:
    for domain in DOMAIN.finditer(text, overlapped=True):
        if EMAIL_HINT_PATTERN.search(domain[0]) and (
            local_part := LOCAL_PART.match(text, endpos=domain.start())
        ):
            yield from (
                Span("email", local_part.start(), end) for end in domain.ends("label")
            )


def _find_numeric_candidates(
    text: str, groups: list[tuple[int, int]]
) -> Iterator[Span]:
    """Yield the candidates that start at the first digit group in ``groups``."""
    start, n_digits = groups[0][0], 0
    start -= text[start - 1 : start] in ("+", "(")
    for n_groups, (group_start, end) in enumerate(groups, 1):
        n_digits += end - group_start
        for kind, valid_counts in DIGIT_COUNTS.items():
            if n_digits in valid_counts and (kind != "ip" or n_groups == 4):
                yield Span(kind, start, end)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features and context features."""
    kind_one_hot = [span.kind == kind for kind in PII_KINDS]
    return [
        *kind_one_hot,
        *_format_features(text[span.start : span.end]),
        *_context_features(text, span),
    ]


def _format_features(value: str) -> list[float]:
    groups = DIGITS.findall(value) or [""]
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups]
    last_word = (LETTERS.findall(value) or [""])[-1]
    return [
        len(value),
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or -1),
        *map(value.count, " .-:+@["),
        value.count("(") - value.count(")"),
        "(" in value,
        "::" in value,
        passes_luhn(digits),
        _has_valid_octets(value),
        bool(DATE.search(value)),
        len(last_word) * value.endswith(last_word),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 3]
    reversed_words = LETTERS.findall(before.lower())[::-1]

    def cue_distance(cues: tuple[str, ...]) -> int:
        return next(
            (i for i, word in enumerate(reversed_words) if word in cues), CONTEXT_CHARS
        )

    def encode_separator(match: regex.Match | None) -> int:
        """Return 0 if there is no adjacent number, 1 if it is separated only by spaces, and 2 otherwise."""
        return 0 if not match else 1 if len(match[0].strip()) == 1 else 2

    return [
        cue_distance(CUE_WORDS[span.kind]),
        cue_distance(NON_PII_CUE_WORDS),
        before[-1:].isalpha(),
        after[:1].isalpha(),
        before.endswith(("$", "€", "£", "#", "/", "=", "_", "-")),
        after[:1] in ("@", "/", ":") or after[:1] in ".-" and after[1:2].isalnum(),
        encode_separator(NUMBER_BEFORE.match(before)),
        encode_separator(NUMBER_AFTER.match(after)),
    ]
