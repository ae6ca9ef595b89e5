"""Person name detection based on word counts aggregated over the corpus.

A word is a proper noun (`proper`) if it appears capitalised far more often than in lower case or
after an article. Two consecutive proper nouns form a person name, unless the phrase contains an
institution or place keyword. A word is a confirmed name (`vouched`) if it is in a name list, or if
it is a proper noun that follows a title, appears in the local part of an email address, or precedes
many distinct proper nouns. A candidate that follows a confirmed name is treated as a surname, and a
confirmed name that is also a proper noun matches on its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    exists,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    when,
)

from recordloom.llm.entities import (
    ALL_GIVEN_NAMES,
    INFIXES,
    NAME_WORD,
    TITLE,
    TITLES,
    WORD_START,
    extract_name_words,
)
from recordloom.operators.execution import fits_broadcast, materialize, union_all
from recordloom.operators.joins import join_dimension

# English, German, French and Spanish determiners. A capitalised word that follows one is taken to
# be a common noun or an organisation.
ARTICLES = (
    "a an the this our their der die das den dem des ein eine einem einen einer im zum zur "
    "le la les un une du au el los las una del"
)
# Capitalised words that are not names: sentence openers, greetings, days and months.
ORDINARY_WORDS = (
    "after also and as ask at before but by call dear for from he hello her hi his however if in "
    "it later meanwhile my no of on or she so thanks that then there they to today tomorrow we "
    "when while with yes yesterday you aber als am dann mit und von avec bonjour et mais pour con "
    "hola para pero por monday tuesday wednesday thursday friday saturday sunday january february "
    "march july september october november december"
)
# Keywords that mark a capitalised phrase as an organisation, place or other non-person entity.
INSTITUTION_WORDS = (
    "act airport association avenida avenue bank boulevard calle center centre church city club "
    "college commons company corporation council county court department east foundation group "
    "hospital hotel house inc institute island lake licence license ltd ministry mount museum new "
    "north office party paseo plaza republic river road rue saint san santa school society south "
    "square state states station street union united university valley version west"
)
# A word is a proper noun if the texts supporting that outnumber those against by over this factor.
PROPER_ODDS = 2
# A proper noun that precedes at least this many distinct proper nouns is a given name.
GIVEN_NAME_PARTNERS = 3

_KNOWN_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})(?![\\p{{L}}\\d])"
_NAME_SEQUENCE = rf"{NAME_WORD}(?:(?: {INFIXES}|-){NAME_WORD}){{1,30}}+"
_INVERTED_NAME = rf"{NAME_WORD}, {NAME_WORD}(?! \p{{Lu}})"
_PHRASE = rf"(?:{_NAME_SEQUENCE}|{_INVERTED_NAME}|(?<=[\p{{Ll}},] ){NAME_WORD}|{_KNOWN_GIVEN_NAME})"
_EMAIL_LOCAL_PART = r"(?<![\p{L}\d._])(\p{L}{2,30}+[._]\p{L}{2,30}+)\d{0,4}@"
_AFTER_ARTICLE = (
    rf" (?=\p{{Lu}})(?<=(?<!\p{{L}})(?i:{ARTICLES.replace(' ', '|')}) )({NAME_WORD})"
)
_PUNCTUATION = ".,;:!?()\"'\r\t"
# Longer sequences of capitalised words are treated as headlines.
_MAX_NAME_WORDS = 5


def may_contain_names(text: Column) -> Column:
    """Return whether the text contains a candidate name or a title. False for null."""
    return coalesce(text.rlike(f"{WORD_START}(?:{_PHRASE}|{TITLE})"), lit(False))


def find_names(
    candidate_docs: DataFrame, corpus: DataFrame, known_names: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the `names` found in the `text` of each candidate `row`, and every classified `word`.

    Rows without names are omitted. All texts in `corpus` count as evidence. `known_names` supplies
    additional names in its `word` column.
    """

    def extract_distinct(pattern: str, group: int) -> Column:
        return array_distinct(regexp_extract_all("text", lit(pattern), group))

    local_parts = when(
        col("text").contains("@"), extract_distinct(_EMAIL_LOCAL_PART, 1)
    )
    matches = materialize(
        candidate_docs.select(
            "row",
            extract_distinct(WORD_START + _PHRASE, 0).alias("phrases"),
            extract_distinct(_AFTER_ARTICLE, 1).alias("nouns"),
            extract_name_words(col("text")).alias("announced"),
            split(concat_ws(".", local_parts), "[._]").alias("addressed"),
        )
    )
    pairs = materialize(_candidate_name_pairs(matches))
    words = materialize(_classify_words(pairs, matches, corpus, known_names))

    def join_word_flags(df: DataFrame, column: str) -> DataFrame:
        word_flags = words.select(
            "word", struct("proper", "vouched").alias(f"{column}_is")
        )
        keyed, keyed_pairs = (
            table.withColumn("word", lower(column)) for table in (df, pairs)
        )
        return join_dimension(
            keyed, word_flags, "word", spread_by="row", sample_from=keyed_pairs
        )

    is_person = expr("""CASE
        WHEN second IS NULL THEN first_is.vouched AND first_is.proper
        WHEN inverted THEN first_is.vouched AND second_is.proper
        ELSE first_is.vouched OR first_is.proper AND second_is.proper
    END""")
    people = join_word_flags(join_word_flags(pairs, "first"), "second").filter(
        is_person
    )
    names = people.select("row", explode(array("first", "second")).alias("name")).union(
        matches.select("row", explode("announced"))
    )
    return names.groupBy("row").agg(collect_set("name").alias("names")), words.select(
        "word"
    )


def _candidate_name_pairs(matches: DataFrame) -> DataFrame:
    """Return each capitalised word as `first`, alone and with a candidate surname as `second`."""

    def is_in_lists(word: Column, *word_lists: str) -> Column:
        return lower(word).isin(" ".join(word_lists).lower().split())

    is_inverted = col("phrase").contains(",")
    words = regexp_extract_all("phrase", lit(NAME_WORD), 0)
    phrases = matches.select("row", explode("phrases").alias("phrase")).select(
        "row",
        is_inverted.alias("inverted"),
        when(is_inverted, reverse(words)).otherwise(words).alias("words"),
    )
    is_institution = exists("words", lambda word: is_in_lists(word, INSTITUTION_WORDS))
    exploded = phrases.filter(
        ~is_institution & (size("words") <= _MAX_NAME_WORDS)
    ).select("*", posexplode("words").alias("at", "first"))
    second = explode(array_distinct(array(get("words", col("at") + 1), lit(None))))
    stop_words = ARTICLES, ORDINARY_WORDS, *TITLES.values()
    has_stop_word = exists(
        array("first", "second"), lambda word: is_in_lists(word, *stop_words)
    )
    return exploded.select("row", "inverted", "first", second.alias("second")).filter(
        ~has_stop_word.eqNullSafe(True) & ~col("first").eqNullSafe(col("second"))
    )


def _classify_words(
    pairs: DataFrame,
    matches: DataFrame,
    corpus: DataFrame,
    known_names: DataFrame | None,
) -> DataFrame:
    """Compute the `proper` and `vouched` flags for each capitalised `word`."""
    first_word = lower("first").alias("word")
    capitalised = materialize(
        pairs.groupBy(first_word).agg(count_distinct("row").alias("support"))
    )

    penalty = lit(-PROPER_ODDS).alias("support")
    # Candidate words are lowercased, so only lower-case occurrences match and count against them.
    tokens = array_distinct(split(replace("text", lit("\n"), lit(" ")), " "))
    occurrences = corpus.select(explode(tokens).alias("spelling")).select(
        btrim("spelling", lit(_PUNCTUATION)).alias("word"), penalty
    )
    if fits_broadcast(capitalised):
        occurrences = occurrences.join(capitalised, "word", "left_semi")
    nouns = matches.select(explode("nouns").alias("first")).select(first_word, penalty)
    hints = matches.select(
        explode(concat("announced", "addressed")).alias("first")
    ).select(first_word, lit(1).alias("support"), lit(True).alias("hinted"))
    is_built_in = col("word").isin([name.lower() for name in ALL_GIVEN_NAMES])
    candidates = capitalised.withColumns({"seen": lit(True), "listed": is_built_in})
    evidence = [candidates, occurrences, nouns, hints]
    if known_names is not None:
        evidence.append(known_names.select("word", lit(True).alias("listed")))

    flags = [bool_or(name).alias(name) for name in ("seen", "hinted", "listed")]
    word_flags = materialize(
        union_all(evidence)
        .groupBy("word")
        .agg((F.sum("support") > 0).alias("proper"), *flags)
        .filter("seen")
        .fillna(False)
    )
    proper_nouns = word_flags.filter("proper").select(col("word").alias("partner"))
    surname_counts = (
        pairs.filter("NOT inverted")
        .select(first_word, lower("second").alias("partner"))
        .distinct()
        .join(proper_nouns, "partner", "left_semi")
        .groupBy("word")
        .count()
    )
    has_many_surnames = coalesce("count", lit(0)) >= GIVEN_NAME_PARTNERS
    is_confirmed = col("listed") | (col("proper") & (col("hinted") | has_many_surnames))
    return word_flags.join(surname_counts, "word", "left").select(
        "word", "proper", is_confirmed.alias("vouched")
    )
