"""Detection patterns and surrogate generators for each kind of PII and secret."""

from __future__ import annotations

import hmac
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.llm.frames import let

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amelie Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah "
    "Isabel Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Monika Olivia Priya Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Antonio Carlos Daniel David Diego Francois George Hans Jacques James Javier "
    "John Jose Juan Klaus Louis Lukas Michael Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
# Gender-specific family name suffixes.
_GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ος ου ης η"
# Street name suffixes.
_STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace"

# Consonants and vowels for each cased script, keyed by a regex matching its letters.
_CONSONANTS_AND_VOWELS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу"),
    r"\p{IsGreek}": ("βγδζκλμνπρτφ", "αειο"),
    r"\p{L}": ("bdfgklmnprstvz", "aeiou"),
}
# Replacement alphabet for each character class.
_ALPHABETS = {
    r"\p{N}": string.digits,
    r"\p{IsHiragana}": "".join(map(chr, range(ord("か"), ord("ん")))),
    r"\p{IsKatakana}": "".join(map(chr, range(ord("カ"), ord("ン")))),
    r"\p{IsHan}": "".join(map(chr, range(ord("一"), ord("一") + 256))),
    r"\p{IsLatin}": string.ascii_lowercase,
    **{
        pattern: consonants + vowels
        for pattern, (consonants, vowels) in _CONSONANTS_AND_VOWELS.items()
    },
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def _regex_alternation(word_lists: Iterable[str]) -> str:
    return f"(?:{'|'.join(word for line in word_lists for word in line.split())})"


def _random_index(seed: Column, pos: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, pos), F.lit(num_choices)).cast("int")


def _random_char(alphabet: Column, seed: Column, pos: Column) -> Column:
    return let(
        alphabet,
        lambda chars: F.substr(
            chars, _random_index(seed, pos, F.length(chars)) + 1, F.lit(1)
        ),
    )


def _map_chars(value: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(value, ""), func), "")


def _match_char_case(reference: Column, char: Column) -> Column:
    return F.when(reference != F.lower(reference), F.upper(char)).otherwise(char)


def _pad_value(value: Column, slack: Column) -> Column:
    return F.concat(
        value,
        F.repeat(F.regexp_extract(value, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1), slack),
    )


def _generate_same_format(value: Column, seed: Column, slack: Column) -> Column:
    """Replace each character with one of the same class, script and case. Hexadecimal values stay hexadecimal."""
    is_hex = value.rlike(r"^(?=.*\d)[0-9a-fA-F:-]{12,}$")

    def replace_char(char: Column, pos: Column) -> Column:
        alphabet = F.when(char.rlike("[a-fA-F]") & is_hex, "abcdef")
        for pattern, chars in _ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(pattern), chars)
        return _match_char_case(char, _random_char(alphabet.otherwise(char), seed, pos))

    return _map_chars(_pad_value(value, slack), replace_char)


def _generate_phone_number(digits: Column, seed: Column, slack: Column) -> Column:
    """Generate a phone number, preserving a trunk prefix of 0. Otherwise the area code starts with 2-9."""
    first_digit = F.when(digits.startswith("0"), 0).otherwise(
        2 + _random_index(seed, F.lit(-1), 8)
    )
    return F.concat(
        first_digit.cast("string"),
        _generate_same_format(F.substr(digits, F.lit(2)), seed, slack),
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (pos % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _generate_card_number(digits: Column, seed: Column, slack: Column) -> Column:
    """Generate a card number with the same network digit. It passes the Luhn check if the original did."""
    body = F.concat(
        F.left(digits, F.lit(1)),
        _generate_same_format(F.substr(digits, F.lit(3)), seed, slack),
    )
    return let(
        body,
        lambda b: F.concat(
            b, F.pmod(_luhn_sum(digits) - _luhn_sum(F.concat(b, F.lit("0"))), F.lit(10))
        ),
    )


def _generate_iban(iban: Column, seed: Column, slack: Column) -> Column:
    """Generate an IBAN with the same country code and valid ISO 13616 check digits."""

    def update_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        check_digits = 98 - F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
        )
        return F.format_string("%s%02d%s", country, check_digits, account)

    country = F.left(iban, F.lit(2))
    return let(_generate_same_format(F.substr(iban, F.lit(5)), seed, slack), build_iban)


def _generate_ip_address(address: Column, seed: Column, slack: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``slack`` is positive."""

    def replace_octet(octet: Column, pos: Column) -> Column:
        low, high = (
            F.element_at(F.lit(bounds), F.length(octet))
            for bounds in ([1, 10, 100], [10, 100, 224])
        )
        return F.when(slack > 0, _random_index(seed, pos, 256)).otherwise(
            low + _random_index(seed, pos, high - low)
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_family_name(name: Column, seed: Column, slack: Column) -> Column:
    """Generate a name of alternating consonants and vowels in the original script."""

    def replace_letter(char: Column, pos: Column) -> Column:
        alphabets = F.coalesce(
            *(
                F.when(char.rlike(script), F.lit(list(pair)))
                for script, pair in _CONSONANTS_AND_VOWELS.items()
            )
        )
        return _match_char_case(
            char, _random_char(F.coalesce(alphabets[pos % 2], char), seed, pos)
        )

    return _map_chars(_pad_value(name, slack), replace_letter)


def _generate_street_address(address: Column, seed: Column, slack: Column) -> Column:
    """Generate a house number with the same digit count and a pronounceable street name."""
    number, street = (
        F.regexp_extract(address, r"^(\d+)(.*)", group_index) for group_index in (1, 2)
    )
    return F.concat(
        F.regexp_replace(_generate_same_format(number, seed, slack), "^0", "1"),
        _generate_family_name(street, seed, slack),
    )


@dataclass(frozen=True)
class FormatRule:
    """Functions to normalize a value (``identity``) and apply its formatting to a surrogate (``restyle``)."""

    identity: Callable[[Column], Column]
    restyle: Callable[[Column, Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _restore_punctuation(value: Column, digits: Column) -> Column:
    def replace_digit(char: Column, pos: Column) -> Column:
        digit_pos = F.length(_extract_digits(F.left(value, pos + 1)))
        return F.when(
            char.rlike(r"\d"), F.substr(digits, digit_pos, F.lit(1))
        ).otherwise(char)

    return F.concat(
        _map_chars(value, replace_digit),
        F.substr(digits, F.length(_extract_digits(value)) + 1),
    )


def _restore_case(value: Column, lower: Column) -> Column:
    return _map_chars(
        lower,
        lambda char, pos: _match_char_case(F.substr(value, pos + 1, F.lit(1)), char),
    )


def _restore_grouping(value: Column, unspaced: Column) -> Column:
    return F.when(
        value.contains(" "), F.regexp_replace(unspaced, "(.{4})(?!$)", "$1 ")
    ).otherwise(unspaced)


_EXACT = FormatRule(lambda value: value, lambda value, surrogate: surrogate)
_IGNORE_CASE = FormatRule(F.lower, _restore_case)
_IGNORE_PUNCTUATION = FormatRule(_extract_digits, _restore_punctuation)
_IGNORE_GROUPING = FormatRule(
    lambda value: F.replace(value, F.lit(" ")), _restore_grouping
)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, matched by the ``lead``, ``value`` and ``tail`` patterns in sequence. Only the value is replaced.

    ``invent`` generates a surrogate from a normalized value and a seed. Its third argument, ``slack``, is 0 until
    the format runs out of unused values, and then controls how far the format is relaxed.
    """

    name: str
    value: str
    lead: str = ""
    tail: str = ""
    spelling: FormatRule = _EXACT
    invent: Callable[[Column, Column, Column], Column] = _generate_same_format


PERSON = PiiKind(
    "person",
    r"(?:\p{Lu}\p{Ll}{0,30}+['-]|Ma?c)?\p{Lu}\p{Ll}{1,30}?",
    lead=r"(?=\p{Lu}\p{Ll}{1,12}+\.? \p{Lu})"
    rf"(?:(?:{_regex_alternation([_TITLES])}\.?|{_regex_alternation(GIVEN_NAMES.values())}) ){{1,3}}",
    tail=f"{_regex_alternation([_GENDERED_ENDINGS])}?",
    invent=_generate_family_name,
)

# If two kinds match at the same position, the one listed first takes precedence.
KINDS = (
    PiiKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){0,6}",
        tail=r"\.\p{L}{2,24}+",
        spelling=_IGNORE_CASE,
    ),
    PiiKind(
        "card",
        r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
        spelling=_IGNORE_PUNCTUATION,
        invent=_generate_card_number,
    ),
    PiiKind(
        "bank_account",
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{4}\d{7}[A-Z\d]{0,19}+| [A-Z\d]{4}(?: \d{4}){2,6}(?: \d{1,3})?)",
        spelling=_IGNORE_GROUPING,
        invent=_generate_iban,
    ),
    PiiKind(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        invent=_generate_ip_address,
    ),
    PiiKind(
        "ipv6", r"(?:[0-9a-fA-F]{1,4}+:){7}[0-9a-fA-F]{1,4}+", spelling=_IGNORE_CASE
    ),
    PiiKind("national_id", r"\d{3}-\d{2}-\d{4}", spelling=_IGNORE_PUNCTUATION),
    PiiKind(
        "phone",
        r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ .-]?)\d(?:[ .-]?\d){7,11}",
        lead=r"(?:\+\d{1,3}[ .-]|\+\d)?",
        spelling=_IGNORE_PUNCTUATION,
        invent=_generate_phone_number,
    ),
    PiiKind(
        "access_key",
        r"[A-Za-z0-9][A-Za-z0-9_-]{15,}+",
        lead="AKIA|ASIA|gh[oprsu]_|sk-|xox[abp]-",
    ),
    PiiKind(
        "password",
        r"""(?=[^\s"']{0,255}\d)[^\s"']{5,}[^\s"'),.;]""",
        lead=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?""",
    ),
    PiiKind(
        "street_address",
        r"[1-9]\d{0,4}+(?: \p{Lu}\p{Ll}{1,30}+){1,3}",
        tail=f" {_regex_alternation([_STREET_TYPES])}",
        invent=_generate_street_address,
    ),
    PERSON,
)


def swap_given_names(lead: Column, key: str) -> Column:
    """Replace each given name with the next one of the same script and gender, in an order derived from ``key``."""
    entries = []
    for name_list in GIVEN_NAMES.values():
        names = sorted(
            name_list.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        entries += [
            f"{name}:{successor}"
            for name, successor in zip(names, names[1:] + names[:1])
        ]
    name_map = F.str_to_map(F.lit(",".join(entries)))
    swapped = F.transform(
        F.split(lead, " "),
        lambda word: F.coalesce(F.try_element_at(name_map, word), word),
    )
    return F.array_join(swapped, " ")
