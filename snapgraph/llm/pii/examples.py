"""Synthetic training data for the default model. All values are randomly generated, not real PII.

Each line mixes PII in various formats with filler words and hard negatives: dates, versions,
prices, checksums, and trigger words used in their ordinary sense.
"""

import random
import string

from snapgraph.llm.pii.crf import Example
from snapgraph.llm.pii.given_names import GIVEN_NAMES
from snapgraph.llm.pii.spans import Span

# Possible values for each template placeholder. In addition, ``w`` is a word, ``W`` a capitalized
# word, and ``o`` an octet (0-255). Text in braces is literal.
_PLACEHOLDERS = {
    "9": string.digits,
    "1": "123456789",
    "A": string.ascii_uppercase,
    "G": sorted(map(str.capitalize, GIVEN_NAMES)),
    "K": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "x": string.ascii_letters + 2 * string.digits,
}

# Value templates for each kind of PII.
VALUE_TEMPLATES = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w99@w.w",
        "w_w@w-w.w",
        "w.99@w9.w.w",
        "W.W@w.w.w",
        "w+w@w.w",
        "w-w.w@w.w",
        "w {[at]} w {[dot]} w",
        "w.w {(at)} w {(dot)} w",
        "w{[at]}w.w",
        "w.w {[at]} w.w",
    ),
    "ip": (
        "o.o.o.o",
        "o.o.o.o",
        "o.o.o.o",
        "1hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh",
        "1999:hh1::hhhh:hhh:hhhh",
        "{fe80}::hhh1:hhhh",
    ),
    "card": (
        "9" * 16,
        "9" * 16,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
        "9999-999999-99999",
        "{37}" + "9" * 13,
    ),
    "phone": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+1 (999) 999-9999",
        "+1-999-999-9999",
        "1-999-999-9999",
        "+19 99 9999 9999",
        "+19 199 9999999",
        "+19999999999",
        "01 99 99 99 99",
        "0199 9999999",
        "019 9999 9999",
        "+19 1 99 99 99 99",
    ),
    "ssn": ("999-99-9999",),
    "iban": (
        "AA99 9999 9999 9999 9999 99",
        "AA" + "9" * 20,
        "AA99 AAAA 9999 9999 9999 99",
        "AA99AAAA" + "9" * 14,
        "AA99 9999 9999 9999 9999 9999",
        "AA99 9999 9999 9999",
        "AA99 9999 9999 9999 9999",
        "AA99 9999 9999 9999 9999 9",
        "AA99AAAA" + "9" * 10,
        "AA99 9999 9999 9999 9999 9999 999",
    ),
    "secret": (
        "h" * 32,
        "h" * 40,
        "h" * 64,
        "x" * 11 + "9",
        "x" * 23 + "9",
        "x" * 40,
        "w_9" + "x" * 31,
        "W1999",
        "w19",
    ),
    "name": ("W", "W W", "W W", "W A. W", "W W-W", "G", "G W", "G A. W"),
}

# Secrets identifiable by their prefix, regardless of context.
KEY_TEMPLATES = (
    "{AKIA}" + "K" * 16,
    "{ASIA}" + "K" * 16,
    "{AIza}" + "x" * 35,
    "{ghp_}9" + "x" * 35,
)

# Full names identifiable by a common given name at the start, regardless of context.
FULL_NAME_TEMPLATES = ("G W", "G W", "G W", "G G", "G A. W", "G W-W", "G G W")

# Any value after a password keyword and a delimiter such as a colon counts as a password.
PASSWORD_TEMPLATES = ("w", "ww", "Ww", "w9w9w", "W9w9w", "W1999")
_PASSWORD_CONTEXTS = (
    "password: *",
    "Password: *",
    "pwd=*",
    'passphrase = "*"',
    "password=*",
)

# Surrounding context, required for some kinds and optional for others; ``*`` marks the value.
_CONTEXTS = {
    "secret": (
        'token = "*"',
        "token: *",
        "api_key=*",
        "API_KEY = '*'",
        '"secret": "*"',
        "secret = *",
        "password: *",
        'password = "*"',
        "password is *",
        "Bearer *",
        "apikey *",
        "passwd=*",
        "token is *",
    ),
    "name": (
        "Mr. *",
        "Mrs. *",
        "Ms *",
        "Dr. *",
        "Prof. *",
        "Herr *",
        "Frau *",
        "Madame *",
        "Señor *",
        "my name is *",
        "Dear *",
        "Hi *",
        "Regards, *",
    ),
    "phone": ("*", "*", "*", "Tel: *", "call *", "phone *", "fax: *"),
}

NON_PII_TEMPLATES = (
    "1",
    "19",
    "199",
    "1999",
    "19999",
    "1999999",
    "1.9",
    "1.9.",
    "19.99",
    "1.9.9",
    "{v}1.19.9",
    "1,999",
    "19,999,999",
    "$199.99",
    "19%",
    "19:99",
    "19:99:99",
    "1999-09-19",
    "19/09/1999",
    "19.09.1999",
    "1999-1999",
    "199-199",
    "(1999)",
    "[19]",
    "1{st}",
    "19{kg}",
    "A1",
    "AA-AA 1.0",
    "W 1.0",
    "W 19, 1999",
    "1999 1999",
    "19 19 19",
    "199 999 999",
    "1.999999",
    "1 + 1 = 1",
    "1999999999",
    "1999999999999",
    "9" * 24,
    "-19.9999, 19.9999",
    "@w",
    "19 @ $1",
    "w_w9",
    "w9",
    "w.w",
    "{https}://w.w/w/199",
    "hhhhhhh1-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
    "#hhhhh1",
    "h" * 40,
    "{version} 1",
    "{Version} 1.9",
    "{version} 1.9.9.9",
    "{build} 19.9.19999.199",
    "{section} 1.1.1.1",
    "{order} 1999999999",
    "{invoice} 1999-999999",
    "{ISBN} 199-9-99-999999-9",
    "{commit} " + "h" * 40,
    "{checksum} " + "h" * 32,
    "{key} w w",
    "{the key is} w",
    "{key} W",
    "{secret} w",
    "{token} w.",
    "{password} w",
    "{password}. W w",
    "{name} w W",
    "{name is} w",
    "{name}. W w",
    "19 {ms} w",
    "{name} = w",
    "{key} = w",
    "{token} 19",
    "{secret} w 1999",
    "{Name}: W W",
    "{name}: W",
    "{Dear} w",
    "{hello} w",
    "{password is} w",
    "{token is} w",
    "W W",
    "G w",
    "{key}: w",
)

_SYLLABLES = (
    "a an be co de en er fa gé he in jo ka li mü ne ñu or pa qui re st th un vo".split()
)
_STOP_WORDS = "a and at for in is of on the to".split()


def make_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` labelled lines, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_make_example(rng) for _ in range(count)]


def _make_example(rng: random.Random) -> Example:
    line, spans = _random_filler(rng), []
    for _ in range(rng.choice((1, 1, 2, 2, 3))):
        opening, closing = rng.choice(12 * [("", "")] + ["()", "<>", '""'])
        line += opening
        if rng.random() < 0.45:
            line += fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        else:
            kind = rng.choice(
                [*VALUE_TEMPLATES, "email", "phone", "secret", "secret", "name", "name"]
            )
            templates, contexts = _choose_templates_and_contexts(kind, rng)
            prefix, suffix = rng.choice(contexts).split("*")
            value = fill_template(rng.choice(templates), rng)
            spans.append(Span(kind, len(line + prefix), len(line + prefix + value)))
            line += prefix + value + suffix
        line += closing + _random_punctuation(rng) + " " + _random_filler(rng)
    return (line.upper() if rng.random() < 0.04 else line), spans


def _choose_templates_and_contexts(
    kind: str, rng: random.Random
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Choose value templates for ``kind`` and the contexts in which they are recognizable."""
    contexts = _CONTEXTS.get(kind, ("*",))
    draw = rng.random()
    if kind == "secret" and draw < 0.25:
        return KEY_TEMPLATES, ("*", "*", rng.choice(contexts))
    if kind == "secret" and draw < 0.45:
        return PASSWORD_TEMPLATES, _PASSWORD_CONTEXTS
    if kind == "name" and draw < 0.4:
        return FULL_NAME_TEMPLATES, ("*", "*", "*", "*", "Name: *")
    return VALUE_TEMPLATES[kind], contexts


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in ``template`` with a random value."""
    parts = template.replace("}", "{").split("{")
    parts[::2] = [
        "".join(_sample_placeholder(char, rng) for char in part) for part in parts[::2]
    ]
    return "".join(parts)


def _sample_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder in "wW":
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return word if placeholder == "w" else word.capitalize()
    return (
        str(rng.randrange(256))
        if placeholder == "o"
        else rng.choice(_PLACEHOLDERS.get(placeholder, placeholder))
    )


def _random_filler(rng: random.Random) -> str:
    words = [
        (
            rng.choice(_STOP_WORDS)
            if placeholder == "s"
            else _sample_placeholder(placeholder, rng)
        )
        for placeholder in rng.choices("swwW", k=rng.choice((0, 1, 1, 2, 2, 3)))
    ]
    return "".join(word + _random_punctuation(rng) + " " for word in words)


def _random_punctuation(rng: random.Random) -> str:
    if rng.random() < 0.06:
        return rng.choice(string.punctuation.replace("@", "")) * rng.randint(1, 3)
    return rng.choice(("", "", "", "", "", ".", ","))
