"""PII recognizers: the pattern, validator and context words for each kind of personal data.

Patterns use Java regex syntax. Quantifiers are possessive or bounded, and a failed match is not
retried within the same run of characters, so matching takes linear time and cannot overflow the
stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, regexp_replace, when

from gridprep.llm import checksums


@dataclass(frozen=True)
class Recognizer:
    """A PII detection rule: `pattern` finds candidate spans and `confirms` validates them.

    `pattern` must not match the empty string. A valid span has the base `score`, which is raised by
    any nearby word in `clues` and lowered by any in `doubts`. Spans from a `mandatory` recognizer
    are reported regardless of score.

    `hint` is a prefilter regex: a text is searched only if `hint` matches its
    `collapse_irrelevant_chars` output, so it must match the collapsed form of every valid span. An
    empty hint matches any text.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] = isnotnull
    clues: str = ""
    doubts: str = ""
    mandatory: bool = False
    hint: str = ""


def collapse_irrelevant_chars(text: Column) -> Column:
    """Replace each run of four or more characters other than digits, `@`, `+` and `:` with `~`."""
    return regexp_replace(text, "[^0123456789@+:]{4,}", "~")


# European countries in the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU PL",
    29: "UA",
    31: "MT",
}

# Context words in English, German, French and Spanish.
_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv expires karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone telephone tel mobile call fax telefon handy téléphone portable teléfono móvil"
_NETWORK_WORDS = "ip ipv4 ipv6 address host client login adresse dirección"
_COMMERCE_WORDS = (
    "order invoice serial tracking isbn sku bestellung rechnung commande facture pedido"
)

_THIRTEEN_DIGITS_PATTERN = "[0-9](?:[ -]?[0-9]){12}"


def _with_boundaries(pattern: str, token_chars: str = "0-9A-Za-z") -> str:
    return f"(?<![{token_chars}])(?:{pattern})(?![{token_chars}])"


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda span: F.length(checksums.extract_digits(span)).between(
        min_digits, max_digits
    )


def _is_long_card(span: Column) -> Column:
    return when(
        _digit_count_validator(16, 19)(span), checksums.passes_luhn(span)
    ).otherwise(False)


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return "(?=[A-Z]{2}[0-9])" + _with_boundaries("|".join(patterns))


MANDATORY_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        clues="email mail contact kontakt courriel correo contacto",
        mandatory=True,
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        checksums.is_ipv4,
        clues=_NETWORK_WORDS,
        doubts="version release build section versión",
        mandatory=True,
        hint=r"\.[0-9]++\.[0-9]",
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){15,}+",
        0.7,
        _is_long_card,
        clues=_CARD_WORDS,
        doubts=_COMMERCE_WORDS,
        mandatory=True,
        hint=_THIRTEEN_DIGITS_PATTERN,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _digit_count_validator(8, 15),
        clues=_PHONE_WORDS,
        mandatory=True,
        hint=r"\+[0-9]",
    ),
)

RECOGNIZERS = (
    *MANDATORY_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        checksums.is_iban,
        clues="iban account bank transfer konto überweisung compte virement cuenta banco",
        hint="[A-Z~][0-9]{2}",
    ),
    Recognizer(
        "short_card",
        "(?<![0-9][ -])"
        + _with_boundaries("[34](?:[ -]?[0-9]){12,14}+(?![ -][0-9])", "0-9A-Za-z+"),
        0.3,
        checksums.passes_luhn,
        clues=_CARD_WORDS,
        doubts=_COMMERCE_WORDS,
        hint=_THIRTEEN_DIGITS_PATTERN,
    ),
    Recognizer(
        "local_phone",
        "(?<![0-9][ .-])"
        + _with_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10}+",
            "0-9A-Za-z+",
        ),
        0.3,
        clues=_PHONE_WORDS,
        doubts=_COMMERCE_WORDS,
        hint="[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7}",
    ),
    Recognizer(
        "us_ssn",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}", "0-9A-Za-z-"),
        0.4,
        checksums.is_us_social_security,
        clues="ssn social security taxpayer",
        doubts=_COMMERCE_WORDS,
        hint="-[0-9]{2}-[0-9]{4}",
    ),
    Recognizer(
        "fr_nir",
        _with_boundaries("[12](?: ?[0-9]){14}"),
        0.4,
        checksums.is_french_social_security,
        clues="nir insee sécurité sociale vitale",
        doubts=_COMMERCE_WORDS,
        hint=_THIRTEEN_DIGITS_PATTERN,
    ),
    Recognizer(
        "es_dni",
        _with_boundaries("[0-9XYZ][0-9]{7}-?[A-Z]"),
        0.5,
        checksums.is_spanish_identity,
        clues="dni nie nif identidad",
        doubts=_COMMERCE_WORDS,
        hint="[0-9]{7}",
    ),
    Recognizer(
        "ipv6",
        _with_boundaries("[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+", "0-9A-Za-z:"),
        0.6,
        checksums.is_ipv6,
        clues=_NETWORK_WORDS,
        hint=":[^:]{0,4}:[^:]{0,4}:",
    ),
    Recognizer(
        "credential",
        _with_boundaries("[0-9A-Za-z_-]{24,}+", "0-9A-Za-z_-"),
        0.2,
        lambda span: span.rlike("[0-9][A-Za-z]++[0-9]"),
        clues="token secret password key bearer passwort kennwort contraseña",
        doubts="commit checksum digest hash md5 sha1 sha256 public",
        hint="[0-9][A-Za-z~]++[0-9]",
    ),
)
