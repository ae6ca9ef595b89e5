"""Generate keyed, format-preserving surrogates for entities and match each mention's formatting."""

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from recordloom.functions.columns import evaluate_once
from recordloom.llm.entities import (
    GIVEN_NAMES,
    NUMERIC_KINDS,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions a format is considered exhausted, and each retry lengthens the value.
ATTEMPTS_IN_FORMAT = 8
# Replacements to try from the name list for a known given name before generating a synthetic one.
ATTEMPTS_IN_LIST = 4


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS_BY_SCRIPT = {
    r"\d": string.digits,
    r"\p{IsLatin}": string.ascii_lowercase,
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsGreek}": _char_range("α", "ω").replace("ς", ""),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "ह"),
    r"\p{IsHiragana}": _char_range("あ", "ん"),
    r"\p{IsKatakana}": _char_range("ア", "ン"),
    r"\p{IsHan}": _char_range("一", "乙"),
    r"\p{IsHangul}": _char_range("가", "거"),
    r"\p{L}": string.ascii_lowercase,
}
_HEXADECIMAL = {r"\d": string.digits, "[A-Fa-f]": "abcdef"}
# Generated names alternate consonants and vowels so that they are pronounceable.
_CONSONANTS = {
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδζκλμνπρτφ",
    r"\p{L}": "bdfghklmnprstvz",
}
_VOWELS = {r"\p{IsCyrillic}": "аеиоу", r"\p{IsGreek}": "αεηιο", r"\p{L}": "aeiou"}
# Surname endings that indicate gender in Slavic languages and in Greek.
_GENDERED_ENDING = "(?<=..)(?:[eo]v[aá]?|sk(?:aya|[aiy])|[еёо]ва?|ина?|ск(?:ая|ий)|[αάηήοό]ς|ο[υύ]|[αάηή])$"
# Final letter of a synthetic given name, by script: female first, then male.
_GIVEN_NAME_ENDINGS = {r"\p{IsCyrillic}": "ан", r"\p{IsGreek}": "ας", r"\p{L}": "ao"}
_HOUSE_DIGITS = {r"\d": "123456789"}


def generate_surrogate(
    kind: Column, entity: Column, gender: Column, key: str, attempt: Column
) -> Column:
    """Generate a deterministic, canonical surrogate with the entity's kind, script and format.

    `gender` is "female" or "male" for a name that is known to be a given name, and otherwise null.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()

    def derive_seed(*parts: Column) -> Column:
        inner_hash = sha2(concat_ws("\n", lit(secret), *parts), 256)
        return sha2(concat(lit(secret), inner_hash), 256)

    seed = derive_seed(kind, attempt, entity)
    pad_length = greatest(attempt - ATTEMPTS_IN_FORMAT + 1, lit(0))
    padded = concat(repeat(regexp_extract(entity, r"[\p{L}\d]", 0), pad_length), entity)

    # Preserve the first digit, which identifies the card network or trunk prefix.
    number = concat(left(padded, lit(1)), _scramble_text(substr(padded, lit(2)), seed))
    hexadecimal = _scramble_text(padded, seed, _HEXADECIMAL)
    ending = regexp_extract(entity, _GENDERED_ENDING, 0)
    stem = left(padded, length(padded) - length(ending))
    surname = concat(_scramble_text(stem, seed, _CONSONANTS, _VOWELS), ending)
    candidate_name = get(split(_given_name_candidates(secret)[entity], " "), attempt)
    return (
        when(
            kind == "email",
            _generate_email_address(
                padded, seed, derive_seed(substring_index(entity, "@", -1))
            ),
        )
        .when(kind == "card", _fix_luhn_check_digit(number))
        .when(kind == "iban", _generate_iban(entity, seed, pad_length))
        .when(kind.isin("phone", "national_id"), number)
        .when(kind == "ipv4", _generate_ipv4_address(seed, pad_length))
        .when((kind == "given_name") & (attempt < ATTEMPTS_IN_LIST), candidate_name)
        .when(gender.isNotNull(), _generate_given_name(padded, gender, seed))
        .when(kind == "surname", surname)
        .when(kind == "street", _generate_street_address(entity, seed, pad_length))
        .when(entity.rlike("^[0-9A-Fa-f:-]+$"), hexadecimal)
        .otherwise(_scramble_text(padded, seed))
    )


def match_formatting(kind: Column, surrogate: Column, original: Column) -> Column:
    """Apply the original value's separators or letter case to a canonical surrogate."""
    with_separators = zip_with(
        split(original, "[A-Z0-9]"),
        split(surrogate, ""),
        lambda separator, character: concat_ws("", separator, character),
    )
    case_matched = transform(
        split(surrogate, ""),
        lambda c, i: _match_case(
            c, substring(original, least(i + 1, length(original)), 1)
        ),
    )
    return (
        when(kind.isin(*NUMERIC_KINDS), array_join(with_separators, ""))
        .when(kind == "secret", surrogate)
        .otherwise(array_join(case_matched, ""))
    )


def _match_case(character: Column, model: Column) -> Column:
    return when(model.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _scramble_text(text: Column, seed: Column, *alphabets: dict[str, str]) -> Column:
    """Replace each character that has an alphabet, preserving case and cycling over `alphabets`."""
    alphabet_cycle = alphabets or [_ALPHABETS_BY_SCRIPT]

    def replace_character(
        character: Column, position: Column, seed_value: Column
    ) -> Column:
        pool_options = [
            when(
                (position % len(alphabet_cycle) == cycle_index)
                & character.rlike(pattern),
                pool,
            )
            for cycle_index, alphabet in enumerate(alphabet_cycle)
            for pattern, pool in alphabet.items()
        ]
        pool = coalesce(*pool_options, character)
        pool_index = pmod(
            xxhash64(seed_value, position), greatest(length(pool), lit(1))
        ).cast("int")
        return substring(pool, pool_index + 1, 1)

    characters = split(text, "")
    # The seed is a hash of the whole text, so avoid recomputing it for every character.
    replacements = evaluate_once(
        seed,
        lambda seed_value: transform(
            characters, lambda c, i: replace_character(c, i, seed_value)
        ),
    )
    return array_join(zip_with(replacements, characters, _match_case), "")


def _generate_email_address(
    address: Column, seed: Column, domain_seed: Column
) -> Column:
    """Scramble an email address, mapping each domain consistently and preserving the TLD."""
    local_part, domain, tld = (
        regexp_extract(address, r"(.*@)(.*)(\..*)", n) for n in (1, 2, 3)
    )
    return concat(
        _scramble_text(local_part, seed), _scramble_text(domain, domain_seed), tld
    )


def _generate_street_address(
    address: Column, seed: Column, pad_length: Column
) -> Column:
    """Scramble the street name and house number, preserving the generic `STREET_WORDS`."""
    street_pattern = lit(f"(?i){STREET_WORDS}")
    padded = regexp_replace(address, r"(?<=\d)(?!\d)", repeat(lit("0"), pad_length))
    alphabets = _HOUSE_DIGITS | _CONSONANTS, _HOUSE_DIGITS | _VOWELS
    scrambled_parts = transform(
        split(padded, street_pattern),
        lambda part, i: _scramble_text(part, xxhash64(seed, i), *alphabets),
    )
    street_words = regexp_extract_all(padded, street_pattern, 0)
    return array_join(
        zip_with(
            scrambled_parts, street_words, lambda part, word: concat_ws("", part, word)
        ),
        "",
    )


def _generate_given_name(name: Column, gender: Column, seed: Column) -> Column:
    """Generate a name of the same length and script, built backwards from a gendered ending."""
    gender_endings = coalesce(
        *[
            when(name.rlike(script), endings)
            for script, endings in _GIVEN_NAME_ENDINGS.items()
        ]
    )
    ending = substring(gender_endings, when(gender == "female", 1).otherwise(2), 1)
    reversed_stem = substr(reverse(name), lit(2))
    ends_in_vowel = lit("".join(_VOWELS.values())).contains(ending)
    scrambled = when(
        ends_in_vowel, _scramble_text(reversed_stem, seed, _CONSONANTS, _VOWELS)
    ).otherwise(_scramble_text(reversed_stem, seed, _VOWELS, _CONSONANTS))
    return concat(reverse(scrambled), ending)


def _generate_ipv4_address(seed: Column, extra_bits: Column) -> Column:
    octet_ranges = (223, 254, 254, 254 * F.pow(lit(2), extra_bits).cast("bigint"))
    octets = [
        pmod(xxhash64(seed, lit(n)), lit(size)) + 1
        for n, size in enumerate(octet_ranges)
    ]
    return concat_ws(".", *octets)


def _fix_luhn_check_digit(number: Column) -> Column:
    payload = left(number, length(number) - 1)
    check_digit = pmod(-luhn_remainder(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _generate_iban(iban: Column, seed: Column, pad_length: Column) -> Column:
    """Generate an IBAN with the same country code and valid ISO 7064 check digits."""
    country_code = left(iban, lit(2))
    bban = _scramble_text(
        concat(substr(iban, lit(5)), repeat(lit("0"), pad_length)), seed
    )
    remainder = iban_remainder(concat(country_code, lit("00"), bban))
    return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _given_name_candidates(secret: str) -> Column:
    """Map each known given name to a space-separated list of replacement candidates.

    The candidates are the next few names of the same script and gender, ordered by a keyed hash.
    """
    entries = []
    for names in GIVEN_NAMES.values():
        ordered_names = names.lower().split()
        ordered_names.sort(
            key=lambda name: hashlib.sha256(f"{name}{secret}".encode()).digest()
        )
        for next_index, name in enumerate(ordered_names, start=1):
            entries.append(
                f"{name}:{' '.join((2 * ordered_names)[next_index : next_index + ATTEMPTS_IN_LIST])}"
            )
    return str_to_map(lit(",".join(entries)))
