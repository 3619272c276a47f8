"""Synthetic labelled texts, used as the default training data for the span model.

Each text embeds a random value in a common format, either personal data or a similar-looking hard negative, in a
short sentence that may or may not include a context keyword.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Each placeholder in a template is replaced with one random character from its alphabet.
_PLACEHOLDERS = {
    "#": digits,
    "!": "23456789",
    "~": digits + "abcdef",
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}
_FILLER_WORDS = "the of and to in is for on with as we it this that from please here der und die le et la que el de".split()
_ENDINGS = ("", ".", ",", "!", ")", ";", "\n", "!!", "***", "###")

ValueGenerator = Callable[[random.Random], str]


class LabelledText(NamedTuple):
    text: str
    spans: list[tuple[str, int, int]]


def _from_templates(*templates: str) -> ValueGenerator:
    def generate(draw: random.Random) -> str:
        fields = {
            **{
                name: "".join(draw.choices(ascii_lowercase, k=draw.randint(3, 9)))
                for name in "abc"
            },
            **{name: draw.randint(0, 255) for name in "pqrs"},
            "y": draw.randint(1935, 2025),
            "m": draw.randint(1, 12),
            "d": draw.randint(1, 28),
        }
        formatted = draw.choice(templates).format(**fields)
        return "".join(draw.choice(_PLACEHOLDERS.get(char, char)) for char in formatted)

    return generate


def _with_luhn_digit(generator: ValueGenerator, right: bool = True) -> ValueGenerator:
    def generate(draw: random.Random) -> str:
        payload = generator(draw)[:-1]
        payload_digits = [int(char) for char in reversed(payload) if char.isdigit()]
        checksum = sum(
            sum(divmod(2 * digit, 10)) for digit in payload_digits[::2]
        ) + sum(payload_digits[1::2])
        return payload + str((-checksum + (0 if right else draw.randint(1, 9))) % 10)

    return generate


def _generate_iban(draw: random.Random) -> str:
    country, account = draw.choice(
        [
            ("DE", "#" * 18),
            ("FR", "#" * 23),
            ("ES", "#" * 20),
            ("GB", "^" * 4 + "#" * 14),
        ]
    )
    account = _from_templates(account)(draw)
    iban = f"{country}{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}{account}"
    return draw.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


_CARD = _from_templates(
    "4" + "#" * 15,
    "5" + "#" * 15,
    "4" + "#" * 12,
    "4### #### #### ####",
    "5###-####-####-####",
    "4###.####.####.####",
    "37## ###### #####",
)
_DATE = _from_templates(
    "{y}-{m:02d}-{d:02d}", "{d:02d}.{m:02d}.{y}", "{m}/{d}/{y}", "{d:02d}/{m:02d}/{y}"
)
_DIGEST = _from_templates(
    "~" * 32, "~" * 40, "~" * 64, "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~"
)
_KEY = _from_templates(
    "*" * 20 + "#",
    "*" * 31 + "#",
    "{a}_" + "*" * 35 + "#",
    "#" + "*" * 41 + "==",
    "^" * 12 + "#^#^^^#^",
)
_NUMBER = _from_templates(*("!" + "#" * length for length in range(3, 13)))
_PLAIN_PHONE = _from_templates(
    "!#########", "0##########", "!## ### ###", "!##-####", "!## ## ## ##"
)
_TYPICAL_PHONE = _from_templates(
    "(!##) ###-####",
    "!##-###-####",
    "!##.###.####",
    "0! ## ## ## ##",
    "0!## #######",
    "0!# #### ####",
    "0!##/######",
    "(0!#) #### ####",
    "1-8##-###-####",
)
_DISGUISED_EMAIL = _from_templates(
    "{a} [at] {b} [dot] com",
    "{a}.{c}(at){b}.org",
    "{a} at {b} dot net",
    "{a}[at]{b}[dot]de",
    "{a}é@{b}.fr",
    "{a}@{b}ü{c}.de",
    "{a}ñ{c}@{b}.es",
    "{a}## AT {b} DOT co DOT uk",
)
_IP_ADDRESS = _from_templates(
    "{p}[.]{q}[.]{r}[.]{s}",
    "{p}.{q}.{r}[.]{s}",
    "2001:db8:~~~~::~~~",
    "fe80::~~~~:~~~~:~~~~:~~~#",
    "2~~~:~~~~:~~~~:~~:~~~~:~~~:~~~~:~~~~",
    "{p}.{q}.{r}.{s}",
    "2~~~:~~~::#",
)

# Each spec is (kind, value generator, "|"-separated context templates). The kind is None for negative examples.
_EXAMPLE_SPECS: tuple[tuple[str | None, ValueGenerator, str], ...] = (
    ("email", _DISGUISED_EMAIL, "{}|{}|write to {}|E-Mail: {}|contact {}|correo {}"),
    ("ip", _IP_ADDRESS, "{}|{}|client {}|IP address: {}|login from {}|host={}"),
    (
        "card",
        _with_luhn_digit(_CARD),
        "{}|card {}|Visa: {}|credit card {} 12/27|Kreditkarte {}|carte {}|tarjeta {} 123",
    ),
    ("card", _with_luhn_digit(_CARD), "2 {}|0417 {}|{} 0326|31 {} 08"),
    (
        "phone",
        _TYPICAL_PHONE,
        "{}|{}|call {}|Phone: {}|Tel. {}|fax {}|téléphone : {}|mobile {}",
    ),
    (
        "phone",
        _PLAIN_PHONE,
        "call me on {}|phone number is {}|Tel: {}|Handy {}|móvil {}|WhatsApp {}|phone={}",
    ),
    (
        "phone",
        _from_templates("+1 (!##) ###-####", "+49 !## #######", "+33 ! ## ## ## ##"),
        "{}|call {}|Tel. {}",
    ),
    (
        "national_id",
        _from_templates("!##-##-####"),
        "{}|SSN {}|social security number: {}",
    ),
    (
        "national_id",
        _from_templates("!########", "!## ## ####"),
        "SSN: {}|social security no. {}|tax id {}|national ID {}",
    ),
    ("iban", _generate_iban, "{}|{}|IBAN {}|account: {}|transfer to {}|Konto {}"),
    (
        "secret",
        _KEY,
        "api_key = \"{}\"|Bearer {}|password: {}|SECRET={}|the access token is {}|'key': '{}'",
    ),
    ("secret", _DIGEST, "token = \"{}\"|API key: {}|client_secret={}|auth_token: '{}'"),
    (
        "birth_date",
        _DATE,
        "born on {}|date of birth: {}|DOB {}|geboren am {}|née le {}|fecha de nacimiento {}",
    ),
    (None, _DATE, "{}|{}|on {}|published {}|last updated: {}|am {}|{} 12:30"),
    (None, _DIGEST, '{}|{}|commit {}|sha256 = "{}"|checksum: {}|id={}|/files/{}.png'),
    (None, _KEY, '{}|https://example.org/{}|watch?v={}|id: {}|name = "{}"'),
    (
        None,
        _from_templates("{a}-{b}-{c}-{y}-##", "{a}/{b}/{y}/{c}", "{a}_{b}_{c}_v#"),
        '{}|see {}|key = "{}"|token in {}',
    ),
    (
        None,
        _with_luhn_digit(_CARD, right=False),
        "{}|{}|order {}|tracking no. {}|serial: {}",
    ),
    (
        None,
        _from_templates(
            "1" + "#" * 12, "0" + "#" * 15, "9" + "#" * 15, "978" + "#" * 10
        ),
        "{}|{}|barcode {}|ISBN {}",
    ),
    (None, _NUMBER, "{}|{}|{}|order {}|invoice no. {}|ticket #{}|{} bytes|id={}"),
    (
        None,
        _from_templates("!.###.###", "!## ### ###", "!# ###", "!###.##", "#.######"),
        "{}|{}|total {}|{} €|{} people",
    ),
    (
        None,
        _from_templates("{y}-20##", "{y}", "1##-!##", "!# !# !# !#", "{y} 20## 20##"),
        "{}|{}|pages {}|call in {}",
    ),
    (
        None,
        _from_templates(
            "978-#-###-#####-#", "^^-###-##-####", "###-###-####-##", "^^##^###^###^###"
        ),
        "{}|part {}|ref {}",
    ),
    (
        None,
        _from_templates("1#:3#:4#", "#:2#:0#", "~~:~~:~~", "!:#:#"),
        "{}|at {}|server time {}",
    ),
    (
        None,
        _from_templates("{a} at {b}.com", "{a} at www.{b}.org"),
        "{}|more {}|contact form {}",
    ),
    (
        None,
        _from_templates("!.1#.####", "1#.#.#####.###", "!.#.#"),
        "{}|version {}|build {}",
    ),
)


def generate_labelled_texts(n_texts: int = 2600, seed: int = 0) -> list[LabelledText]:
    """Generate short texts, each labelled with the (kind, start, end) span of its personal data, if any."""
    rng, examples = random.Random(seed), []
    for i in range(n_texts):
        kind, generator, contexts = _EXAMPLE_SPECS[i % len(_EXAMPLE_SPECS)]
        value, (left_context, right_context) = generator(rng), rng.choice(
            contexts.split("|")
        ).split("{}")
        prefix = (
            "".join(
                f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randint(0, 5))
            )
            + left_context
        )
        suffix = (
            right_context
            + rng.choice(_ENDINGS)
            + "".join(f" {word}" for word in rng.choices(_FILLER_WORDS, k=i % 3))
        )
        prefix = prefix.upper() if rng.random() < 0.1 else prefix
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        examples.append(LabelledText(prefix + value + suffix, spans))
    return examples
