"""Generate synthetic training examples for an unlabelled corpus.

Synthetic PII and hard negatives (values that only resemble PII) are inserted between corpus words.
The formats go beyond those the regex patterns cover, so the model learns to find what they miss.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from chartlake.llm.pii.crf import Example
from chartlake.llm.pii.patterns import Span, passes_luhn

# Placeholders: 9 = digit, F = hex digit, A = uppercase letter, * = letter or digit, W = word,
# B = number up to 255, X = number above 255. {m,n} repeats the preceding placeholder.
FORMATS = {
    "email": [
        "W@W.W",
        "W.W@W.W",
        "W@W.W.W",
        "W9{1,4}@W.W",
        "W.9{1,4}@W9.W.W",
        "W_W@W-W.W",
        "W+W@W.W",
        "W [at] W [dot] W",
        "W.W [at] W.W",
        "W(at)W.W",
        "W[at]W[dot]W",
        "W (at) W (dot) W",
    ],
    "ip": [
        "B.B.B.B",
        "B.B.B.B",
        "FFFF:FFFF:FFFF:FFFF:FFFF:FFFF:FFFF:FFFF",
        "9FFF:FFF::FFFF:FFF9",
    ],
    "card": [
        "9{13,19}",
        "9{16,16}",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99 999 9{6,8}",
        "+9{10,13}",
        "+9-999-999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
        "09 99 99 99 99",
    ],
    "iban": [
        "AA9{18,22}",
        "AA99AAAA9{10,14}",
        "AA99 9999 9999 9999 9999 99",
        "AA99 9999 9999 9999 9999 9999",
        "AA99 AAAA 9999 9999 9999 99",
    ],
    "ssn": ["999-99-9999"],
    "secret": ["9F{31,63}", "*{10,24}9*{10,24}", "A{4,12}9A{6,12}9A{6,12}"],
}
HARD_NEGATIVE_FORMATS = [
    "9",
    "99",
    "9{3,4}",
    "9{5,12}",
    "9.9",
    "9{1,3}.99",
    "9.9.9",
    "9.99.999",
    "v9.9",
    "9,999",
    "9,999,999",
    "99 999",
    "$9{1,4}.99",
    "99%",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "99:99:99",
    "9999-99-99 99:99:99",
    "9999-9999",
    "99-99",
    "(9999)",
    "[99]",
    "#9{3,6}",
    "+99",
    "-9.9",
    "9 9 99 9",
    "99 999 99 9999",
    "X.B.B.X",
    "B.X.B.B",
    "B.B.B",
    "B.B.B.B.B",
    "W9",
    "A9",
    "AA-999",
    "999-9-99-999999-9",
    "@W",
    "W @ W",
    "W(9)",
    "W_9",
    "9F{6,11}",
    "9F{31,63}",
]
CONTEXT_PREFIXES = {
    "email": ["email ", "mail: ", "contact ", "<"],
    "ip": ["host ", "IP: ", "from "],
    "card": ["card ", "Visa: "],
    "phone": ["call ", "phone: ", "Tel. ", "fax "],
    "iban": ["IBAN ", "account: "],
    "ssn": ["SSN ", "ssn: "],
    "secret": [
        'token = "',
        "token: ",
        'secret = "',
        "SECRET=",
        "api_key = '",
        "key: ",
        "password: ",
        'password="',
        "Bearer ",
    ],
    None: [
        "version ",
        "order ",
        "page ",
        "commit ",
        "sha: ",
        'id = "',
        "ISBN ",
        "No. ",
        "<",
    ],
}

_ALPHABETS = {
    "9": string.digits,
    "F": "0123456789abcdef",
    "A": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_CONTEXT_SUFFIXES = ["", "", "", ".", ",", ")", ";", ">", '"', "'", "!", "?"]
_HARD_NEGATIVE_FRACTION = 0.45


def generate_synthetic_examples(texts: Sequence[str], count: int) -> list[Example]:
    """Deterministically generate `count` short examples, using words from `texts` as context."""
    rng = Random(0)
    words = [
        word for text in texts for word in text.split() if not re.search("[0-9@]", word)
    ]
    words = words or [_fill_pattern("W", rng) for _ in range(100)]

    def sample_context(min_words: int) -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.randint(min_words, 4)]
        )

    examples = []
    for _ in range(count):
        text, spans = sample_context(0), []
        for _ in range(rng.choice((1, 1, 2))):
            kind = (
                None
                if rng.random() < _HARD_NEGATIVE_FRACTION
                else rng.choice(list(FORMATS))
            )
            value = _generate_value(kind, rng)
            # Only the preceding context distinguishes a hexadecimal secret from a checksum.
            needs_prefix = kind == "secret" and set(value) <= set(_ALPHABETS["F"])
            if needs_prefix or rng.random() < 0.3:
                text += rng.choice(CONTEXT_PREFIXES[kind])
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{rng.choice(_CONTEXT_SUFFIXES)} {sample_context(rng.random() < 0.9)}"
        examples.append((text, spans))
    return examples


def _generate_value(kind: str | None, rng: Random) -> str:
    """Generate a value of the given PII kind, or a hard negative if `kind` is None.

    Hard negatives include card numbers that fail the Luhn check.
    """
    is_card_like = kind == "card" or (kind is None and rng.random() < 0.2)
    pattern = rng.choice(
        FORMATS["card"] if is_card_like else FORMATS.get(kind, HARD_NEGATIVE_FORMATS)
    )
    value = _fill_pattern(pattern, rng)
    while is_card_like and passes_luhn(re.sub("[^0-9]", "", value)) != (kind == "card"):
        value = _fill_pattern(pattern, rng)
    return value


def _fill_pattern(pattern: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        symbol, min_count, max_count = match.groups("1")
        if symbol == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        if symbol in "BX":
            return str(rng.randint(0, 255) if symbol == "B" else rng.randint(256, 999))
        return "".join(
            rng.choices(
                _ALPHABETS[symbol], k=rng.randint(int(min_count), int(max_count))
            )
        )

    return re.sub(r"([9FA*WBX])(?:\{(\d+),(\d+)\})?", fill_placeholder, pattern)
