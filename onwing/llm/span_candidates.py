"""Spark SQL expressions that extract candidate PII spans from text and compute features for scoring them.

Every expression operates on arrays within a single row, so text is never shuffled. Offsets are zero-based code point
positions with an exclusive end. Every regex runs in linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "secret",
    "birth_date",
)
EMAIL, IP, CARD, PHONE, NATIONAL_ID, IBAN, SECRET, BIRTH_DATE = PII_KINDS

# Feature values are integers in the range [0, FEATURE_LEVELS).
FEATURE_LEVELS = 64
_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12

# Keywords that commonly precede each PII kind, and those that precede non-PII numbers, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    EMAIL: "mail|contact|write|reach|kontakt|courriel|correo",
    IP: r"\bip|host|client|server|address|login|connect|adresse|dirección",
    CARD: "card|visa|amex|credit|debit|karte|carte|tarjeta",
    PHONE: r"phone|\btel|\btél|call|mobil|\bcell|\bfax|whatsapp|handy|portable|móvil",
    NATIONAL_ID: r"\bssn|social security|taxpayer|tax id|national id",
    IBAN: "iban|account|transfer|konto|compte|cuenta",
    SECRET: "key|token|secret|passw|bearer|credential|contraseña",
    BIRTH_DATE: r"born|birth|\bdob|geboren|geburt|naissance|\bnée? le|naci",
}
NON_PII_KEYWORDS = (
    r"order|invoice|isbn|version|release|build|commit|\bsha|\bmd5|hash|checksum|uuid|serial|\bsku|\bean|barcode|\bref"
    r"|tracking|ticket|\bpart|page|section|total|price|population|published|updated|rechnung|facture|factura"
)


def let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and exposes it to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(values: str, combine: str) -> str:
    """Build SQL for a prefix scan of non-negative integers under ``combine(x, y)``, doubling the offset each step."""
    previous = "coalesce(get(so_far, place - shiftleft(1, power)), 0)"
    step = f"transform(so_far, (own, place) -> {combine.format(x='own', y=previous)})"
    powers = "sequence(0, length(bin(size(terms))) - 1)"
    return let(
        "terms", values, f"aggregate({powers}, terms, (so_far, power) -> {step})"
    )


def encode_fixed_width(text: str) -> str:
    """Build SQL that encodes text as UTF-32, so any substring can be located in constant time."""
    return f"encode({text}, 'UTF-32')"


def stretch(encoded_text: str, start: str, end: str | None = None) -> str:
    """Build SQL for a substring of :func:`encode_fixed_width` output. The prepended BOM preserves any BOM in the text."""
    length = f", 4 * ({end} - ({start}))" if end else ""
    return f"decode(concat(X'0000FEFF', substring({encoded_text}, 4 * ({start}) + 1{length})), 'UTF-32')"


def _keep_chars(char_class: str, value: str) -> str:
    return f"regexp_replace({value}, r'[^{char_class}]++', '')"


def _passes_luhn(value: str, fewest: int = 1, most: int = 19) -> str:
    digit = "ascii(substring(digits, -place, 1)) - 48"
    term = f"IF(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    checksum = (
        f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {term})"
    )
    is_valid = (
        f"IF(length(digits) BETWEEN {fewest} AND {most}, {checksum} % 10 = 0, false)"
    )
    return let("digits", _keep_chars("0-9", value), is_valid)


def _passes_mod_97(value: str) -> str:
    char_code = "ascii(substring(signs, (place + 3) % length(signs) + 1, 1))"
    next_remainder = f"IF({char_code} < 65, 10 * rest + {char_code} - 48, 100 * rest + {char_code} - 55) % 97"
    remainder = (
        f"aggregate(sequence(1, length(signs)), 0, (rest, place) -> {next_remainder})"
    )
    return let(
        "signs",
        _keep_chars("0-9A-Z", value),
        f"IF(length(signs) BETWEEN 15 AND 34, {remainder} = 1, false)",
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Extracts the leftmost non-overlapping matches of a regex from texts that pass the cheap prefilter ``needs``.

    A *strict* generator has a ``valid`` predicate on ``hit.value``: matches that satisfy it are always treated as
    PII, and the others are dropped. Matches from lenient generators are scored by a model.
    """

    kind: str
    needs: str
    pattern: str
    valid: str | None = None

    def matches(self, text: str) -> str:
        """Build SQL for an array of (``generator``, ``start``, ``end``, ``value``), deriving offsets from the gaps between matches."""
        index = GENERATORS.index(self)
        pattern = f"r'{self.pattern}'"
        end_offsets = running(
            "transform(found, (value, no) -> length(gaps[no]) + length(value))",
            "{x} + {y}",
        )
        hit = f"named_struct('generator', {index}, 'start', stop - length(value), 'end', stop, 'value', value)"
        spans = let(
            "gaps",
            f"split({text}, {pattern}, -1)",
            f"zip_with(found, {end_offsets}, (value, stop) -> {hit})",
        )
        hits = let(
            "found",
            f"regexp_extract_all({text}, {pattern}, 0)",
            f"IF(size(found) > 0, {spans}, array())",
        )
        return (
            f"IF({self.needs}, filter({hits}, hit -> {self.valid or 'true'}), array())"
        )


# Cheap checks that decide whether a generator needs to run. Each is evaluated once per text, and most texts pass none.
_PREFILTERS = {
    "digit": "{text} RLIKE '[0-9]'",
    "at_sign": "contains({text}, '@')",
    "spelled_sign": r"{text} RLIKE r'(?i)[\[( ](?:dot[\]) ]|at[\])])'",
}
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT, _DOT = (
    rf"(?: ?[\[(]{word}[\])] ?| {word} |{symbol})"
    for word, symbol in (("at", "@"), ("dot", r"\."))
)
_EMAIL_LOCAL_CHARS = r"\p{L}\p{N}_%+-"

GENERATORS = (
    # If a match fails at the start of a run, it fails at every later position too, so the lookbehinds don't affect results.
    CandidateGenerator(
        EMAIL,
        "has.at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        IP,
        "has.digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rf"forall(split(hit.value, r'\.'), part -> part RLIKE r'\A0*+{_OCTET_PATTERN}?\z')",
    ),
    CandidateGenerator(
        CARD,
        "has.digit",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn("hit.value", fewest=14),
    ),
    CandidateGenerator(
        PHONE,
        "has.digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_keep_chars('0-9', 'hit.value')}) BETWEEN 10 AND 15",
    ),
    CandidateGenerator(
        EMAIL,
        "has.at_sign OR has.spelled_sign",
        rf"(?i)(?<![.{_EMAIL_LOCAL_CHARS}])[.{_EMAIL_LOCAL_CHARS}]{{1,64}}+{_AT}[{_EMAIL_LOCAL_CHARS}]{{1,63}}+(?:{_DOT}[\p{{L}}\p{{N}}-]{{2,63}}+){{1,8}}+",
    ),
    CandidateGenerator(
        IP,
        "has.digit",
        rf"(?=[0-9])(?<![0-9]){_OCTET_PATTERN}(?:(?:\[\.\]|\(\.\)|\.){_OCTET_PATTERN}){{3}}(?![0-9])",
    ),
    CandidateGenerator(
        IP,
        "has.digit",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        CARD,
        "has.digit",
        r"(?=\d)(?<!\d)(?:\d{13,19}+|\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\d)",
    ),
    CandidateGenerator(
        PHONE,
        "has.digit",
        r"(?=[\d(])(?<![\d+])(?:\(\d{2,5}\) ?|\d{1,5}[ ./-])?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    ),
    CandidateGenerator(
        NATIONAL_ID, "has.digit", r"(?=\d)(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        IBAN,
        "has.digit",
        r"(?=[A-Z])(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        SECRET, "has.digit", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+={0,2}+"
    ),
    CandidateGenerator(
        BIRTH_DATE,
        "has.digit",
        r"(?=\d)(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})(?!\d)",
    ),
)
STRICT_GENERATORS = tuple(generator for generator in GENERATORS if generator.valid)
LENIENT_GENERATORS = tuple(generator for generator in GENERATORS if not generator.valid)

HIT_KIND_EXPR = f"array({', '.join(repr(generator.kind) for generator in GENERATORS)})[hit.generator]"
IS_STRICT_HIT_EXPR = f"hit.generator < {len(STRICT_GENERATORS)}"

_KEYWORD_WHEN_CLAUSES = " ".join(
    f"WHEN '{kind}' THEN around.before RLIKE r'(?iu){keywords}'"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)
_COUNTED_CHAR_CLASSES = {
    "digits": "0-9",
    "letters": r"\p{L}",
    "capitals": "A-Z",
    "spaces": " ",
    "dots": ".",
    "hyphens": r"\-",
}

FORMAT_FEATURES = {
    **{
        f"from_{generator.kind}_{index}": f"hit.generator = {index}"
        for index, generator in enumerate(LENIENT_GENERATORS, len(STRICT_GENERATORS))
    },
    "length": "length(hit.value)",
    **{
        f"n_{name}": f"length({_keep_chars(char_class, 'hit.value')})"
        for name, char_class in _COUNTED_CHAR_CLASSES.items()
    },
    "n_colons": f"length({_keep_chars(':', 'hit.value')})",
    "n_distinct": "size(array_distinct(split(hit.value, '')))",
    "first_digit": "instr('0123456789', left(hit.value, 1))",
    "has_bracket": r"hit.value RLIKE r'[\[(]'",
    "has_slash": "contains(hit.value, '/')",
    "has_at_sign": "contains(hit.value, '@')",
    "is_like_date": r"hit.value RLIKE r'\A(?:(?:19|20)\d\d[ ./-]|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\z)'",
    "is_in_thousands": r"hit.value RLIKE r'\A[1-9]\d{0,2}(?:[ .]\d{3})++\z'",
    "passes_luhn": _passes_luhn("hit.value"),
    "passes_mod_97": _passes_mod_97("hit.value"),
}
CONTEXT_FEATURES = {
    "is_announced": f"CASE {HIT_KIND_EXPR} {_KEYWORD_WHEN_CLAUSES} END",
    "is_called_otherwise": f"around.before RLIKE r'(?iu){NON_PII_KEYWORDS}'",
    "is_assigned": r"around.before RLIKE r'[=:] ?[\x22\x27]?\z'",
    "continues_before": r"around.before RLIKE r'(?:[\w#/+]|\w[.:-]|\d\)? )\z'",
    "continues_after": r"around.after RLIKE r'\A(?:[\w/]|[.:-]\w|[, ]\d)'",
    "has_unit": r"around.after RLIKE r'(?i)\A ?(?:[%€$£]|(?:kg|km|eur|usd|euros|dollars|people|units|bytes)\b)'",
}
FEATURES = FORMAT_FEATURES | CONTEXT_FEATURES


def hits(text: str, generators: Sequence[CandidateGenerator] = GENERATORS) -> str:
    """Build SQL for all matches of ``generators`` in a non-null text. Matches from different generators may overlap."""
    prefilter_fields = ", ".join(
        f"'{name}', {predicate.replace('{text}', text)}"
        for name, predicate in _PREFILTERS.items()
    )
    return let(
        "has",
        f"named_struct({prefilter_fields})",
        f"concat({', '.join(generator.matches(text) for generator in generators)})",
    )


def build_hit_features(encoded_text: str) -> str:
    """Build SQL for the ``FEATURES`` array of the SQL variable ``hit``, given its text from :func:`encode_fixed_width`."""
    before = stretch(
        encoded_text, f"greatest(hit.start - {_CONTEXT_BEFORE}, 0)", "hit.start"
    )
    after = stretch(encoded_text, "hit.end", f"hit.end + {_CONTEXT_AFTER}")
    clipped_features = ", ".join(
        f"least(int({feature}), {FEATURE_LEVELS - 1})" for feature in FEATURES.values()
    )
    return let(
        "around",
        f"named_struct('before', {before}, 'after', {after})",
        f"array({clipped_features})",
    )
