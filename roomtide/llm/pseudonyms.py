"""Replacing personal data with keyed pseudonyms of the same format, in built-in functions only and with no shuffle."""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import first_match
from roomtide.llm.feistel import FeistelCipher
from roomtide.llm.frames import let, with_struct_fields

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# The ways of writing a date, in the order in which they are tried.
_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR_PATTERN}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
}
# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# What introduces a credential: an assignment, or the prefix of a well-known kind of access key.
_SECRET_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?(?:= ?["']?|: ?["']|: (?=[\w+/-]*\d))"""
    r"|A[KS]IA(?=[A-Z0-9]{16})|gh[pousr]_(?=\w{36})"
)


class PiiFormat(NamedTuple):
    """What a kind of value looks like, and its pseudonym, which is null for a value that fails validation."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""

    def filled(new: Column) -> Column:
        def character(old: Column, at: Column) -> Column:
            digit = F.substring(
                new, F.length(_extract_digits(F.left(value, at + 1))), 1
            )
            return F.when(old.between("0", "9"), digit).otherwise(old)

        return F.array_join(F.transform(F.split(value, ""), character), "")

    return let(digits, filled)


def _luhn_check_digit(body: Column) -> Column:
    def term(digit: Column, at: Column) -> Column:
        return (
            F.when(at % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), term),
        F.lit(0),
        lambda left, right: left + right,
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the first digit, which names the network, and passes the Luhn check again."""
    digits = _extract_digits(value)
    body = F.left(digits, F.length(digits) - 1)
    moved = F.concat(
        F.left(body, F.lit(1)), cipher.permute_text(F.substr(body, F.lit(2)))
    )
    pseudonym = _replace_digits(
        value, let(moved, lambda new: F.concat(new, _luhn_check_digit(new)))
    )
    return F.when(digits.endswith(_luhn_check_digit(body)), pseudonym)


def _iban_check_digits(value: Column) -> Column:
    rotated = F.concat(
        F.substr(F.replace(value, F.lit(" ")), F.lit(5)),
        F.left(value, F.lit(2)),
        F.lit("00"),
    )
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    rest = F.aggregate(
        numbers,
        F.lit(0),
        lambda left, n: (left * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.format_string("%02d", 98 - rest)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the letters, and passes the modulo 97 check again."""
    moved = _replace_digits(
        value,
        F.concat(
            F.lit("00"), cipher.permute_text(F.substr(_extract_digits(value), F.lit(3)))
        ),
    )
    pseudonym = let(moved, lambda new: F.overlay(new, _iban_check_digits(new), 3))
    return F.when(F.substring(value, 3, 2) == _iban_check_digits(value), pseudonym)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Stays among the numbers that can be issued: areas 1 to 899 but 666, and no part that is zero."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    ranks = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def written(new: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            new[0] + F.when(new[0] > 664, 2).otherwise(1),
            new[1] + 1,
            new[2] + 1,
        )

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, let(cipher.permute(ranks, F.lit([898, 99, 9999])), written))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""
    octets = F.split(value, r"\.").cast("array<int>")
    floors = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    moved = cipher.permute(
        F.zip_with(octets, floors, lambda octet, floor: octet - floor), radices
    )
    written = F.zip_with(
        moved, floors, lambda rank, floor: (rank + floor).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(written, "."))


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps a country code, so that a number is linked whether or not it is written with one."""
    digits = _extract_digits(value)
    country = F.regexp_extract(value, r"^\+([17]|\d{2,3}(?=\D)|\d\d)", 1)
    moved = F.concat(
        country, cipher.permute_text(F.substr(digits, F.length(country) + 1))
    )
    return F.when(F.length(digits).between(8, 15), _replace_digits(value, moved))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Another day of the years 1900 to 2099 in the same layout."""
    first = F.lit(_FIRST_DAY).cast("date")
    width = _DAY_RADICES[1]
    readings = [
        F.struct(
            F.lit(layout).alias("layout"),
            F.when(_full_match(value, shape), F.try_to_date(value, layout)).alias(
                "day"
            ),
        )
        for layout, shape in _DATE_FORMATS.items()
    ]

    def moved(reading: Column) -> Column:
        rank = F.date_diff(reading["day"], first)
        parts = cipher.permute(
            F.array(F.floor(rank / width), rank % width), F.lit(list(_DAY_RADICES))
        )
        day = F.date_add(
            first, let(parts, lambda new: new[0] * width + new[1]).cast("int")
        )
        return F.call_function("date_format", day, reading["layout"])

    return F.get(
        F.transform(
            F.filter(F.array(*readings), lambda reading: reading["day"].isNotNull()),
            moved,
        ),
        0,
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the top-level domain only."""
    rest = F.regexp_extract(value, r"^(.*)\.", 1)
    ending = F.substring_index(value, ".", -1)
    return F.concat(cipher.permute_text(rest), F.lit("."), ending)


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps what introduces the secret; a hexadecimal secret stays hexadecimal."""
    lead = F.regexp_extract(value, f"^(?:{_SECRET_PREFIX_PATTERN})", 0)
    secret = F.substr(value, F.length(lead) + 1)
    alphabet = F.when(_full_match(secret, r"\p{XDigit}{16,}"), 6).otherwise(26)
    return F.concat(
        lead, let(alphabet, lambda letters: cipher.permute_text(secret, letters))
    )


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _with_number_boundaries(pattern: str) -> str:
    """``pattern`` where it is not part of a longer number or word. A time of day may follow."""
    return rf"(?<!\d[.-])(?:{pattern})(?!(?!T\d)\p{{Alnum}}|[.-]\d)"


PII_FORMATS = {
    "email": PiiFormat(
        r"[\w.+-]{1,64}+@(?:[\p{Alnum}-]{1,63}\.){1,8}\p{Alpha}{2,24}",
        _pseudonymize_email,
    ),
    "secret": PiiFormat(
        rf"(?:{_SECRET_PREFIX_PATTERN})[\w+/-]{{8,}}", _pseudonymize_secret
    ),
    "iban": PiiFormat(
        _with_number_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: \d{4}){0,5}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "date": PiiFormat(
        _with_number_boundaries("|".join(_DATE_FORMATS.values())), _pseudonymize_date
    ),
    "social_security": PiiFormat(
        _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    "ip_address": PiiFormat(
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    "card": PiiFormat(
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "phone": PiiFormat(
        _with_number_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+\d{8,15}|\+\d{1,3}(?: \(\d{1,4}\))?(?:[ -]\d{1,8}){1,5}"
        ),
        _pseudonymize_phone,
    ),
}
# Every format has a digit or a sign in or just after its first word. Testing that first spares ordinary words the rest.
_PREFILTER_LOOKAHEAD = r"""(?=[A-Za-z.-]{0,64}+ ?[\d@=:"'_+(]|A[KS]IA)"""
_CANDIDATE_PATTERN = rf"(?<!\p{{Alnum}}){_PREFILTER_LOOKAHEAD}(?:{'|'.join(form.pattern for form in PII_FORMATS.values())})"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and with the list of ``pseudonyms`` and their kinds.

    Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses and dates are validated and mapped to
    valid values of the same layout; what fails validation stays. E-mail addresses and credentials keep their
    character classes. Under one ``key`` equal values get equal pseudonyms in every document and every run, and
    different values of a format different ones. A digest of the key is part of the query plan, so guard event logs
    as you guard the key.

    Texts of any length are searched whole. A text without findings, null and empty ones included, is unchanged and
    has an empty list. Each row is treated alone, other columns are kept, and no rows give no rows.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    digest = hashlib.sha256(key.encode()).hexdigest()

    def finding(value: Column) -> Column:
        def judged(kind: str) -> Column:
            pseudonym = PII_FORMATS[kind].pseudonym(value, FeistelCipher(digest, kind))
            return F.struct(F.lit(kind).alias("kind"), pseudonym.alias("value"))

        return first_match(
            (_full_match(value, form.pattern), judged(kind))
            for kind, form in PII_FORMATS.items()
        )

    def rewritten(values: Column, findings: Column) -> Column:
        replacements = F.zip_with(
            findings, values, lambda found, value: F.coalesce(found["value"], value)
        )
        parts = F.zip_with(
            F.split("text", _CANDIDATE_PATTERN),
            replacements,
            lambda gap, new: F.concat_ws("", gap, new),
        )
        return F.struct(
            F.when(F.size(values) > 0, F.array_join(parts, ""))
            .otherwise(F.col("text"))
            .alias("text"),
            F.filter(findings, lambda found: found["value"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    def replaced(values: Column) -> Column:
        return let(
            F.transform(values, finding), lambda findings: rewritten(values, findings)
        )

    return with_struct_fields(
        docs,
        let(
            F.regexp_extract_all(
                F.coalesce("text", F.lit("")), F.lit(_CANDIDATE_PATTERN), 0
            ),
            replaced,
        ),
    )
