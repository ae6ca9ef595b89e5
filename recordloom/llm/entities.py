"""PII detection in text, and canonicalisation of entity mentions for matching."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    substr,
    transform,
    upper,
    when,
)


class EntityPattern(NamedTuple):
    """Regexes for one entity format: a prefix (`cue`) preserved in the text, then the value."""

    kind: str
    cue: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
# Country calling codes are prefix-free: 1 and 7, the listed two-digit codes, else three digits.
_CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
)
_SECRET_NAME = "(?i:password|passwd|pwd|secret|token|api[_-]?key)"
_SECRET = r"""[^\s"',;]{5,}[A-Za-z0-9]"""
# A bare colon also occurs in prose, so a plain word after it matches only at the end of a line.
_ASSIGNMENT = r"""(?:["']? ?= ?["']?|["'] ?: ?["']?| ?: ?["'])"""
_NOT_PROSE = r"(?!\p{L}[\p{Ll}-]*+(?:[,;]|[.!?:)]++(?!\S)| ++\S))"
# The length of an IBAN by country (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
# French, British and German phone numbers in national format, after the trunk prefix 0.
_NATIONAL_PHONE = r"[1-9](?:(?:[ .-]\d\d){4}|\d{1,3} \d{3,4} \d{4}|\d{1,3}[ /-]\d{6,8})"
# Spanish phone numbers have no trunk prefix, and must not be part of a longer number.
_SPANISH_PHONE = r"(?<!\d[ .,])[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})(?![ .,]\d)"
_EMAIL = r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"

# Street types that follow the street name, as a word or a suffix, and those that precede it.
_STREET_AFTER = "Avenue|Boulevard|Drive|Lane|Road|Square|Street"
_STREET_SUFFIX = "allee|gasse|platz|strasse|straße"
_STREET_BEFORE = "Avenida|Calle|Paseo|Plaza|[Aa]venue|[Bb]oulevard|[Rr]ue"
_STREET_PARTICLE = "de|del|des|du|la|las|los"
# The non-identifying parts of an address.
STREET_WORDS = (
    rf"(?<![^ ])(?:{_STREET_AFTER}|{_STREET_BEFORE}|{_STREET_PARTICLE})(?![^ ,])"
    rf"|(?:{_STREET_SUFFIX})(?= \d)"
)
_PROPER = r"\p{Lu}\p{Ll}{1,40}"
_HOUSE = r"[1-9]\d{0,4}"
_PREFIXED_STREET = (
    rf"(?:{_STREET_BEFORE})(?: (?:{_STREET_PARTICLE})){{0,2}}(?: {_PROPER}+){{1,2}}"
)
# A trailing house number must not be the start of a longer number or an email address.
_STREET = (
    rf"{_HOUSE}(?:(?: {_PROPER}+){{1,3}} (?:{_STREET_AFTER})|,? {_PREFIXED_STREET})"
    rf"|(?:{_PREFIXED_STREET},?|{_PROPER}+(?<={_STREET_SUFFIX})) {_HOUSE}(?![ .:-]\d|[\w.%+-]{{0,63}}@)"
)

# If several patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "secret", rf"{_SECRET_NAME}(?:{_ASSIGNMENT}| ?: ?+{_NOT_PROSE})", _SECRET
    ),
    EntityPattern("email", "", _EMAIL),
    EntityPattern("secret", "A[KS]IA", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret", "gh[opsur]_|sk-|xox[abp]-", "[A-Za-z0-9_-]{19,}[A-Za-z0-9]"
    ),
    EntityPattern("iban", r"(?=[A-Z]{2}\d)", _IBAN),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "card", "", r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityPattern(
        "phone", f"(?:{_CALLING_CODE})?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", _CALLING_CODE, r"\(?\d(?:[ .()-]{0,2}\d){6,11}(?![.-]\d)"),
    EntityPattern("phone", "0", _NATIONAL_PHONE),
    EntityPattern("phone", "", _SPANISH_PHONE),
    EntityPattern("street", "", _STREET),
)
# Every entity pattern requires one of these, and checking for them first is much cheaper.
_PREFILTER = r"[\d@=:_-]|A[KS]IA"
# Entity kinds whose separators are only formatting.
NUMERIC_KINDS = ("iban", "card", "national_id", "phone")

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María Monika Olivia "
        "Patricia Petra Sarah Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier "
        "John Joseph José Juan Klaus Luis Manuel Michael Miguel Pablo Paul Peter Pierre Richard "
        "Robert Stefan Thomas William Wolfgang"
    ),
    ("Cyrillic", "female"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}
# Honorifics that precede a name, by gender.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία",
    "male": "Herr Monsieur Mr Señor Sr Господин Κύριος",
    "either": "Dr Prof",
}
# Particles that may precede a surname.
PARTICLES = "da de del der di la le van von"

ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()
_GIVEN = f"(?:{'|'.join(ALL_GIVEN_NAMES)}) "
WORD_START = r"(?=\p{Lu})(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"
NAME_WORD = rf"(?:Ma?c|O')?\p{{Lu}}\p{{Ll}}{{1,40}}{_WORD_END}"
_TITLE_BY_GENDER = {
    gender: rf"(?:{titles.replace(' ', '|')})\.? " for gender, titles in TITLES.items()
}
TITLE = "|".join(_TITLE_BY_GENDER.values())
INFIXES = rf"(?:(?:\p{{Lu}}\.|{PARTICLES.replace(' ', '|')}) ){{0,3}}"
_SURNAME = rf"{INFIXES}{NAME_WORD}(?:-{NAME_WORD})?"
_PERSON = (
    rf"{WORD_START}(?:(?:{TITLE}){{1,3}}+|(?={_GIVEN}{_SURNAME}))"
    rf"((?:{NAME_WORD} ){{0,2}}{_SURNAME})"
)
_ANY_ENTITY = "|".join(
    f"(?:{pattern.cue})(?:{pattern.value})" for pattern in ENTITY_PATTERNS
)
_STRUCTURED = f"(?<![A-Za-z0-9])(?:{_ANY_ENTITY})(?![A-Za-z0-9])"


def has_structured_entities(text: Column) -> Column:
    """Return whether the text contains a match for any of ENTITY_PATTERNS. False for null."""
    return coalesce(text.rlike(_PREFILTER) & text.rlike(_STRUCTURED), lit(False))


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of names that follow a title or start with a known given name."""
    person_names = array_join(regexp_extract_all(text, lit(_PERSON), 1), " ")
    return array_distinct(regexp_extract_all(person_names, lit(NAME_WORD), 0))


def mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches structured entities and any of `name_words`.

    Each name word matches anywhere in the text, including on its own or in upper case.
    """
    words = concat_ws("|", name_words)
    case_variants = concat_ws("|", words, upper(words))
    name_regex = concat(lit(f"|{WORD_START}(?:"), case_variants, lit(f"){_WORD_END}"))
    return concat_ws("", lit(_STRUCTURED), when(words != "", name_regex))


def titled_given_names(text: Column, gender: str) -> Column:
    """Extract the distinct, lowercased given names between a title of `gender` and a surname."""
    title_regex = rf"{WORD_START}{_TITLE_BY_GENDER[gender]}(?:{_TITLE_BY_GENDER['either']}){{0,2}}+"
    names = regexp_extract_all(text, lit(rf"{title_regex}({NAME_WORD}) {_SURNAME}"), 1)
    return array_distinct(transform(names, lambda name: lower(name)))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of its `kind` and its non-identifying prefix (`cue`).

    The kind is null for a card number that fails the Luhn check, and for an IBAN match that fails
    its checksum and has too few digits to be a mistyped IBAN.
    """

    def build_result(kind: Column, prefix: Column) -> Column:
        return struct(kind.alias("kind"), prefix.alias("cue"))

    checks = {
        "card": luhn_remainder(mention) == 0,
        "iban": (iban_remainder(mention) == 1)
        | (regexp_count(mention, lit(r"\d")) >= 10),
    }
    branches = []
    for pattern in ENTITY_PATTERNS:
        anchored_regex = rf"\A({pattern.cue})(?:{pattern.value})\z"
        prefix = regexp_extract(mention, anchored_regex, 1)
        is_valid = checks.get(pattern.kind, lit(True))
        branches.append(
            when(
                mention.rlike(anchored_regex),
                build_result(when(is_valid, pattern.kind), prefix),
            )
        )
    is_given_name = lower(mention).isin([name.lower() for name in ALL_GIVEN_NAMES])
    return coalesce(
        *branches,
        build_result(when(is_given_name, "given_name").otherwise("surname"), lit("")),
    )


def luhn_remainder(card_number: Column) -> Column:
    """Compute the Luhn checksum, which is 0 if the card number's check digit is valid."""
    digits = regexp_extract_all(reverse(card_number), lit(r"\d"), 0).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        digits, lambda d, i: when(i % 2 == 1, get(doubled, d)).otherwise(d)
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum (ISO 7064), which is 1 if the IBAN's check digits are valid."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
    )


def canonicalise_entity(kind: Column, value: Column) -> Column:
    """Strip formatting from numeric entities and lowercase the others. Secrets are unchanged."""
    return (
        when(kind.isin(*NUMERIC_KINDS), regexp_replace(value, "[^A-Z0-9]", ""))
        .when(kind == "secret", value)
        .when(kind == "ipv4", regexp_replace(value, r"\b0+(?=\d)", ""))
        .otherwise(lower(value))
    )
