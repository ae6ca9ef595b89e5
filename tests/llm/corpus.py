"""Small synthetic test corpora. All prose is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er ing and wh ou ly ed sh ea ow ck".split(),
    "de": "sch ung keit pf ü ein ach tz ö ber ich zu".split(),
    "fr": "eau oi é aux ier que è ç eux ment ll oû".split(),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "carried kept score ids row lot point cohort vertex pattern words host declared language "
    "n_words fingerprint component_id shard key digest node document _salt a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words ",
    "It's 'll we've  a  b　\nc\r\n\r\n d \x0b\x1f e",
    "Ünïcödé ΣΑΣ İi 日本語のテキスト。🙂🙂 é ́x",
    "a  <|endoftext|> b<|startoftext|>\n<|endoftext|>",
    "x\0y 123 4567 !!! ...",
]


def generate_prose(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate `num_words` random words grouped into sentences and paragraphs."""
    rng, parts = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 14))
        word_syllables = [
            rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))
            for _ in range(sentence_length)
        ]
        parts += [
            " ".join(map("".join, word_syllables)).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
        num_words -= sentence_length
    return "".join(parts).strip()


def generate_corrupted_text(seed: int, num_words: int = 120) -> str:
    """Generate prose with one of three kinds of corruption, selected by `seed`."""
    text = generate_prose(seed, num_words)
    return [text.replace(" ", " | "), text.replace(" ", "### "), text.upper()][seed % 3]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts or `(doc_id, text[, lang[, source]])`, with conflicting columns."""
    records = []
    for index, row in enumerate(rows):
        row = row if isinstance(row, tuple) else (index, row)
        records.append((*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")))
    return with_conflicting_columns(
        create_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random texts dense with characters that affect token boundaries."""
    parts = [
        *" \n\r\t'sltd.!1é語🙂  ́",
        " ",
        "  ",
        "'ll",
        "the",
        "aaaa",
        "<|endoftext|>",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(count)]
