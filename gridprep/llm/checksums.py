"""Spark expressions that validate the check digits and value ranges of identifier strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    translate,
    when,
)

# Check letters for Spanish identity numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _symbol_values(text: Column) -> Column:
    """Return the base-36 value of each digit and uppercase letter, in order (A=10, Z=35)."""
    symbols = regexp_extract_all(text, lit("[0-9A-Z]"), 0)
    return transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))


def passes_luhn(number: Column) -> Column:
    """Validate the Luhn (mod 10) checksum, which doubles every second digit from the right."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(_symbol_values(number)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def mod_97(text: Column) -> Column:
    """Compute an arbitrary-length number modulo 97, expanding each letter to two digits."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(_symbol_values(text), lit(0), update_remainder)


def is_iban(account: Column) -> Column:
    """Validate the ISO 13616 checksum: mod 97 is 1 with the first four characters moved last."""
    return mod_97(concat(substr(account, lit(5)), left(account, lit(4)))) == 1


def is_french_social_security(number: Column) -> Column:
    """Check that the last two of the 15 digits equal 97 - (the first 13 digits mod 97)."""
    digits = extract_digits(number)
    return mod_97(digits.substr(1, 13)) + digits.substr(14, 2).cast("int") == 97


def is_spanish_identity(number: Column) -> Column:
    """Validate the DNI/NIE check letter, treating a leading X, Y or Z as 0, 1 or 2."""
    value = translate(number.substr(1, 8), "XYZ", "012").cast("int")
    return number.endswith(substr(lit(_DNI_LETTERS), value % 23 + 1, lit(1)))


def is_us_social_security(number: Column) -> Column:
    """Check that no SSN segment is all zeros and the area number is not 666 or 900 and above."""
    return ~number.rlike(r"\A(?:000|666|9)|-00-|-0000")


def is_ipv4(address: Column) -> Column:
    """Check that every octet is at most 255, allowing any number of leading zeros."""
    return forall(split(address, "[.]"), lambda octet: octet.cast("double") <= 255)


def is_ipv6(address: Column) -> Column:
    """Check for eight groups, or three to seven groups with a single `::`.

    Matches with fewer groups are rejected because they are usually source code.
    """
    n_groups = regexp_count(address, lit("[^:]+"))
    n_double_colons = regexp_count(address, lit("::"))
    has_valid_group_count = when(n_double_colons == 0, n_groups == 8).otherwise(
        n_groups.between(3, 7)
    )
    return (
        has_valid_group_count & (n_double_colons <= 1) & ~address.rlike(r":::|[^:]:\z")
    )
