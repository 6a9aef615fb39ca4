"""Spark SQL expressions that generate keyed, format-preserving surrogates for PII.

A surrogate is generated from an entity's canonical `value`, then formatted to match each mention.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    split,
    str_to_map,
    substr,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from newsloom.functions.common import let, record
from newsloom.llm.pii_patterns import (
    CASE_ENDING,
    CASE_FORMS,
    GIVEN_NAMES,
    API_KEY_PREFIX,
    NAME_SUFFIX,
    STREET_TYPES,
    STREET_PARTICLES,
    JWT_PREFIX,
)

NUMBER_KINDS = ("phone", "card", "ssn", "iban")

# The kind of a given name is this prefix followed by its gender.
GIVEN_KIND_PREFIX = "given_"

# Number of trailing digits that identify a phone number, with or without its country code.
PHONE_DIGITS = 10

# Case endings of unknown Russian given names, by gender and case index. Other endings are treated as nominative.
_CASE_ENDING_PATTERNS = {
    "m": {1: "[ая]", 2: "[ую]", 4: "ом|[аеилр]ем", 5: "е|ии"},
    "f": {1: "[иы]", 2: "е", 3: "[ую]", 4: "[ео]й"},
}

# After this many collisions, assume the format's value space is saturated and lengthen the surrogate by one character.
ATTEMPTS_PER_LENGTH = 3

# Lowercase replacement alphabet for each character class. The first matching class is used.
_SURROGATE_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחלמנסקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    r"\p{L}": "bcdfghklmnprstvz",
}

# Tokenize an address into the whole words that a surrogate preserves, and single characters for everything else.
_STREET_WORDS = "|".join([*STREET_TYPES.values(), STREET_PARTICLES])
_ADDRESS_PARTS = (
    rf"(?i)(?:(?<![\p{{L}}\d])(?:{_STREET_WORDS})|{STREET_TYPES['de']})(?!\p{{L}})\.?|."
)


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 as a hex string."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def given_name_surrogates(key: bytes) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, value, surrogate) for each known given name, using a keyed cyclic permutation per script and gender."""
    for (_, gender), names in GIVEN_NAMES.items():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        yield from (
            (GIVEN_KIND_PREFIX + gender, name, successor)
            for name, successor in zip(shuffled, shuffled[1:] + shuffled[:1])
        )


def lookup_constant(entries: Mapping[str, object], key: Column) -> Column:
    """Look up a key in a small constant map, returning null if it is missing."""
    return try_element_at(
        str_to_map(lit(",".join(f"{k}:{v}" for k, v in entries.items()))), key
    )


def parse_given_name(gender: Column, word: Column) -> Column:
    """Parse a word as a form of a known given name, returning its lowercase `name` and first matching `case_no`."""
    form_lookup = {
        gender + form.lower(): f"{name.lower()} {CASE_FORMS[name].index(form)}"
        for (_, gender), names in GIVEN_NAMES.items()
        for name in names
        for form in CASE_FORMS[name]
    }
    fields = split(lookup_constant(form_lookup, concat(gender, lower(word))), " ")
    return record(name=fields[0], case_no=fields[1].cast("int"))


def given_name_forms(name: Column) -> Column:
    """Return the inflected forms of a known given name. `name` must be lowercase."""
    return split(
        lookup_constant(
            {name.lower(): " ".join(forms) for name, forms in CASE_FORMS.items()}, name
        ),
        " ",
    )


def given_stem(word: Column) -> Column:
    """Lowercase a given name and strip any possible Russian case ending."""
    return regexp_replace(lower(word), "(?<=..)(?:[аеёийоуыьэюя]|(?<=[еёо])м)+$", "")


def name_stem(word: Column) -> Column:
    """Strip the case and gender ending, if any, from a surname or patronymic."""
    return regexp_replace(word, f"(?iu)(?<=..(?:{NAME_SUFFIX}))(?:{CASE_ENDING})$", "")


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to the canonical value shared by all mentions of the same entity."""
    return (
        when(kind == "secret", mention)
        .when(kind == "phone", right(_strip_separators(mention), lit(PHONE_DIGITS)))
        .when(kind.isin(*NUMBER_KINDS), _strip_separators(mention))
        .when(kind == "ipv6", _expand_ipv6(mention))
        .when(kind == "name", lower(name_stem(mention)))
        .otherwise(lower(mention))
    )


def is_valid_mention(kind: Column, mention: Column) -> Column:
    """Apply the Luhn check to card numbers without separators, to rule out other long numbers. All other mentions pass."""
    return when(
        (kind == "card") & mention.rlike(r"^\d+$"), _with_luhn_digit(mention) == mention
    ).otherwise(True)


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate with the same kind, script and format as `value`. Card numbers and IBANs get valid checksums."""
    extra_length = floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    prefix = when(
        kind == "secret",
        regexp_extract(value, f"^(?:{API_KEY_PREFIX}|{JWT_PREFIX})", 0),
    ).otherwise(
        left(
            value,
            when(kind == "iban", 4).when(kind.isin("phone", "card"), 1).otherwise(0),
        )
    )
    suffix = when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0))
    suffix = suffix.when(
        kind == "name", regexp_extract(value, f"(?<=..)(?:{NAME_SUFFIX})$", 0)
    ).otherwise("")
    body = substr(
        value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
    )
    is_hex = (kind == "mac") | ((kind == "secret") & value.rlike("^[0-9a-fA-F]+$"))
    padded_body = let(
        body, lambda text: concat(repeat(left(text, lit(1)), extra_length), text)
    )
    return let(
        concat(
            prefix,
            _randomize_characters(_split_characters(padded_body), seed, is_hex),
            suffix,
        ),
        lambda randomized: when(
            kind == "ipv4", _generate_ip_address(value, seed, extra_length)
        )
        .when(kind == "ipv6", _generate_ipv6_groups(value, seed, extra_length))
        .when(
            kind.startswith(GIVEN_KIND_PREFIX),
            _generate_given_name(kind, value, seed, extra_length),
        )
        .when(kind == "address", _generate_street_address(value, seed, extra_length))
        .when(kind == "card", _with_luhn_digit(randomized))
        .when(kind == "iban", _with_iban_check_digits(randomized))
        .otherwise(randomized),
    )


def format_surrogate(
    kind: Column, mention: Column, value: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match a mention's separators, or its capitalization and case ending."""
    separators = split(mention, "[A-Z0-9]")
    country_code = left(
        _strip_separators(mention), length(_strip_separators(mention)) - length(value)
    )
    chars = _split_characters(concat(country_code, surrogate))
    separated_chars = zip_with(
        separators, chars, lambda separator, new: concat_ws("", separator, new)
    )
    cased_chars = zip_with(
        _split_characters(surrogate), _split_characters(mention), _match_letter_case
    )
    ending = substr(mention, length(value) + 1)
    return (
        when(kind == "secret", surrogate)
        .when(kind.isin(*NUMBER_KINDS), array_join(separated_chars, ""))
        .when(kind == "ipv6", _match_ipv6_format(mention, surrogate))
        .when(
            kind.startswith(GIVEN_KIND_PREFIX),
            _match_inflection(mention, right(kind, lit(1)), surrogate),
        )
        .when(
            (kind == "name") & (mention == upper(mention)),
            concat(upper(surrogate), ending),
        )
        .otherwise(concat(array_join(cased_chars, ""), ending))
    )


def _strip_separators(number: Column) -> Column:
    return regexp_replace(number, "[^A-Z0-9]", "")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _match_letter_case(new: Column, old: Column) -> Column:
    return when(old != lower(old), upper(new)).otherwise(new)


def _seeded_randint(upper_bound: Column, seed: Column, index: Column) -> Column:
    return pmod(xxhash64(seed, index), upper_bound).cast("int")


def _randomize_characters(tokens: Column, seed: Column, is_hex: Column) -> Column:
    """Join tokens, replacing each single digit, vowel or consonant with a seeded random one of the same script and case."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = when(is_hex & char.rlike("[a-fA-F]"), "abcdef")
        for char_class, letters in _SURROGATE_ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(f"(?iu)^{char_class}$"), letters)
        replacement = let(
            alphabet,
            lambda choices: substr(
                choices, _seeded_randint(length(choices), seed, index) + 1, lit(1)
            ),
        )
        return coalesce(
            let(replacement, lambda new: _match_letter_case(new, char)), char
        )

    return array_join(transform(tokens, replace_char), "")


def _generate_given_name(
    kind: Column, value: Column, seed: Column, extra_length: Column
) -> Column:
    """Sample a known name of the same script and gender, falling back to hyphenated names after repeated collisions."""
    script = when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(
        value.rlike(r"\p{IsGreek}"), "greek"
    )
    pools = {
        script + GIVEN_KIND_PREFIX + gender: " ".join(names).lower()
        for (script, gender), names in GIVEN_NAMES.items()
    }
    pool = split(lookup_constant(pools, concat(script.otherwise("latin"), kind)), " ")
    names = transform(
        sequence(lit(0), extra_length),
        lambda index: pool[_seeded_randint(size(pool), seed, index)],
    )
    return array_join(array_distinct(names), "-")


def _match_inflection(mention: Column, gender: Column, surrogate: Column) -> Column:
    """Inflect a given-name surrogate to match the grammatical case and capitalization of a mention."""
    case_no = when(lit(False), 0)
    for ending_gender, endings in _CASE_ENDING_PATTERNS.items():
        for case_index, ending in endings.items():
            case_no = case_no.when(
                (gender == ending_gender) & mention.rlike(f"(?iu)(?:{ending})$"),
                case_index,
            )
    case_no = coalesce(parse_given_name(gender, mention)["case_no"], case_no, lit(0))
    inflected = array_join(
        transform(split(surrogate, "-"), lambda name: given_name_forms(name)[case_no]),
        "-",
    )
    return when(mention == upper(mention), upper(inflected)).otherwise(inflected)


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to eight lowercase groups without leading zeros."""
    zero_groups = concat(repeat(lit(":0"), 9 - size(split(address, ":"))), lit(":"))
    return regexp_replace(
        replace(lower(address), lit("::"), zero_groups), r"\b0+\B", ""
    )


def _generate_ipv6_groups(value: Column, seed: Column, extra_length: Column) -> Column:
    """Generate IPv6 groups of the same widths, or full width after repeated collisions. Zero groups are kept for `::`."""
    template = when(extra_length == 0, value).otherwise(
        regexp_replace(value, r"\b[^0:]\w*|^0", "1a1a")
    )
    randomized = _randomize_characters(
        regexp_extract_all(template, lit(":0|."), 0), seed, lit(True)
    )
    groups = zip_with(
        split(template, ":"), split(randomized, ":"), _preserve_zero_group
    )
    return array_join(groups, ":")


def _preserve_zero_group(old: Column, new: Column) -> Column:
    return when(old == "0", old).otherwise(regexp_replace(new, "^0", "1"))


def _match_ipv6_format(mention: Column, surrogate: Column) -> Column:
    """Format an IPv6 surrogate to match the `::` compression, leading zeros and letter case of a mention."""
    mention_groups = split(mention, ":")
    surrogate_groups = split(surrogate, ":")

    def format_group(group: Column, index: Column) -> Column:
        new_group = surrogate_groups[
            when(index < array_position(mention_groups, ""), index).otherwise(
                index + 8 - size(mention_groups)
            )
        ]
        return when(group == "", "").otherwise(
            lpad(new_group, greatest(length(group), length(new_group)), lit("0"))
        )

    address = array_join(transform(mention_groups, format_group), ":")
    return when(mention == lower(mention), address).otherwise(upper(address))


def _generate_street_address(
    value: Column, seed: Column, extra_length: Column
) -> Column:
    """Randomize the street name and numbers, preserving the street type. Numbers get longer after repeated collisions."""
    template = regexp_replace(
        value, lit(r"\d+"), concat(repeat(lit("1"), extra_length), lit("$0"))
    )
    randomized = _randomize_characters(
        regexp_extract_all(template, lit(_ADDRESS_PARTS), 0), seed, lit(False)
    )
    return regexp_replace(randomized, r"(?<!\d)0", "1")


def _generate_ip_address(value: Column, seed: Column, extra_length: Column) -> Column:
    """Generate octets of the same widths. Repeated collisions fall back to any width, then to an IPv6 documentation address."""

    def generate_octet(old: Column, index: Column) -> Column:
        width = when(extra_length == 0, length(old)).otherwise(0)
        return lit([0, 0, 10, 100])[width] + _seeded_randint(
            lit([256, 10, 90, 156])[width], seed, index
        )

    ipv6_groups = (substr(seed, lit(1 + 4 * i), lit(4)) for i in range(6))
    octets = transform(split(value, r"\."), generate_octet).cast("array<string>")
    return when(extra_length < 2, array_join(octets, ".")).otherwise(
        concat_ws(":", lit("2001:db8"), *ipv6_groups)
    )


def _with_luhn_digit(number: Column) -> Column:
    payload = left(number, length(number) - 1)
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = _split_characters(reverse(payload)).cast("array<int>")
    terms = transform(
        digits,
        lambda digit, index: when(index % 2 == 0, doubled_digit_sums[digit]).otherwise(
            digit
        ),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    numbers = transform(
        _split_characters(concat(account, country, lit("00"))),
        lambda char: conv(char, 36, 10),
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: concat(acc.cast("string"), n).cast("int") % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
