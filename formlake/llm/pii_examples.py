"""Generate synthetic training examples for a corpus without PII annotations.

Synthetic PII values and hard negatives are surrounded by words sampled from the corpus.
"""

import re
from random import Random
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, regexp_extract_all

from formlake.llm.frames import bounded_sample
from formlake.llm.pii_candidates import (
    CUE_WORDS,
    PII_KINDS,
    NON_PII_CUE_WORDS,
    passes_luhn,
)

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), H up to four hex digits,
# X exactly two hex digits, W a word, T a top-level domain and D a date.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W##@W#.W.T",
        "Wé@W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W at W dot T",
        "W @ W.T",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "H:H:H:H:H:H:H:H", "2001:H::H:H", "2a0#:H:H::H"),
    "card": (
        "4###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "3### ###### #####",
        "5###.####.####.####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
    ),
    "national_id": ("###-##-####",),
}
# Formats that count as PII only when preceded by a cue word.
AMBIGUOUS_FORMATS = {
    "phone": ("N#########", "N## N## ####", "N##-####"),
    "national_id": ("#########", "### ## ####"),
}
HARD_NEGATIVE_FORMATS = (
    *(template for templates in AMBIGUOUS_FORMATS.values() for template in templates),
    *PII_FORMATS["card"],
    *("#" * length for length in (7, 8, 11, 12, 13, 16, 16, 18)),
    *(
        "D",
        "D 1#:3#:2#",
        "19##-20##",
        "978-#-##-######-#",
        "#.##.#.####",
        "O.O.O.O.O.O",
        "N##.9##.#.3##",
    ),
    *(
        "$#######.##",
        "N ### ### ###",
        "##.######",
        "## ## ### # #### ## ###",
        "O O O O O",
        "#####-####",
    ),
    *(
        "XXXXXXXXX",
        "XX#########XX",
        "W#########W",
        "W_##########",
        "W-###-###-####",
        "X:X:X:X:X:X",
    ),
    *("W@#.#.#", "W @ #.##", "W::W", "W at W dot W W"),
)
FILLER_WORDS = (
    "the",
    "and",
    "for",
    "with",
    "from",
    "that",
    "this",
    "please",
    "here",
    "today",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "io", "info")
WORDS_PER_DOCUMENT = 100


def generate_synthetic_annotations(
    docs: DataFrame, examples: int = 6000, max_context_docs: int = 200
) -> DataFrame:
    """Generate ``examples`` rows of short ``text`` annotated with PII ``spans``. Half contain no PII.

    Context words are sampled from at most ``max_context_docs`` documents.
    """
    words = regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,20}[.,]?(?!\S)"), 0)
    sample = bounded_sample(docs, "doc_id", max_context_docs).select(
        explode(F.slice(words, 1, WORDS_PER_DOCUMENT))
    )
    vocabulary = sorted([*FILLER_WORDS, *sample.toArrow()[0].to_pylist()])
    rng = Random(0)
    table = pa.Table.from_pylist(
        [_generate_example(rng, vocabulary, i % 2 == 0) for i in range(examples)]
    )
    return docs.sparkSession.createDataFrame(table)


def _generate_example(rng: Random, vocabulary: list[str], is_pii: bool) -> dict:
    kind = rng.choice(PII_KINDS)
    value, cue = (
        _generate_pii_value(rng, kind) if is_pii else _generate_hard_negative(rng)
    )
    words_before = rng.choices(vocabulary, k=rng.randrange(8))
    if cue:
        words_before += [
            rng.choice((cue, cue.title(), f"{cue}:")),
            *rng.choices(vocabulary, k=rng.randrange(3)),
        ]
    words_after = rng.choices(vocabulary, k=rng.randrange(4))
    # Adjacent numbers, such as a card's expiry date, cause the strict patterns to overmatch.
    if rng.random() < 0.15:
        words_after.insert(0, _fill_template(rng, rng.choice(("##/##", "#", "20##"))))
    elif rng.random() < 0.1:
        words_before.append(_fill_template(rng, rng.choice(("#", "20##"))))
    prefix = "".join(f"{word} " for word in words_before)
    spans = [
        {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    ] * is_pii
    suffix = rng.choice((" ", " ", " ", ", ", ". ", "\n")) + " ".join(words_after)
    return {"text": prefix + value + suffix, "spans": spans}


def _generate_pii_value(rng: Random, kind: str) -> tuple[str, str | None]:
    cue = rng.choice(CUE_WORDS[kind])
    if kind in AMBIGUOUS_FORMATS and rng.random() < 0.3:
        return _fill_template(rng, rng.choice(AMBIGUOUS_FORMATS[kind])), cue
    value = _fill_template(rng, rng.choice(PII_FORMATS[kind]))
    return _with_check_digit(value, True) if kind == "card" else value, rng.choice(
        (cue, None)
    )


def _generate_hard_negative(rng: Random) -> tuple[str, str | None]:
    cue = rng.choice(NON_PII_CUE_WORDS)
    if rng.random() < 0.05:
        return _fill_template(rng, rng.choice(("N##-N##-####", "###-##-####"))), cue
    template = rng.choice(HARD_NEGATIVE_FORMATS)
    value = _fill_template(rng, template)
    return (
        _with_check_digit(value, False) if template in PII_FORMATS["card"] else value
    ), rng.choice((cue, None))


def _with_check_digit(value: str, valid: bool) -> str:
    candidates = (value[:-1] + digit for digit in digits)
    return next(
        candidate
        for candidate in candidates
        if passes_luhn(re.sub(r"\D", "", candidate)) == valid
    )


def _fill_template(rng: Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice(digits[2:]),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.getrandbits(rng.choice((4, 12, 16, 16))):x}",
        "X": lambda: f"{rng.getrandbits(8):02x}",
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))),
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "D": lambda: f"{rng.randint(1950, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
