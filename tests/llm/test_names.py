"""Test replacement of person names missing from the built-in lists. All people are fictional."""

import random
import re

from recordloom.llm.entities import ALL_GIVEN_NAMES
from recordloom.llm.surrogates import assign_surrogates, replace_entities
from tests.llm.corpus import documents, generate_prose
from tests.tables import create_dataframe, collect_sorted_tuples

GIVEN_NAMES = "Amara Bjorn Chiara Dmitri Esther Farid Giulia Hiroshi Ingrid Jamal Keiko Lars".split()
FAMILY_NAMES = "Abara Brown Chen Dubois Eriksen Fischer Gupta Haddad Ito Kowalski Nguyen Young".split()
NAME_TEMPLATES = [
    "{} {} came",
    "we met {} {} there",
    "ask {} Q. {} or {}",
    "Dear {} van {}",
    "by {1}, {0}",
]
# Capitalized words that are not person names, and two surnames used as ordinary lowercase words.
NEGATIVE_EXAMPLES = [
    "a brown dog and a young cat met in the open air for a quiet walk",
    "Quiet Walk",
    "Open Air",
    "under the Apache License, Version 2",
    "they flew to New Zealand on Monday",
    "er gab dem Kunden Geld, denn das Geld war da",
    "she read the Daily Courier",
]


def test_replaces_injected_names_one_to_one_without_false_positives(spark):
    rng, texts = random.Random(0), []
    for seed in range(240):
        given_name = rng.choice(GIVEN_NAMES)
        family_name = rng.choice(FAMILY_NAMES)
        mention = rng.choice(NAME_TEMPLATES).format(
            given_name, family_name, family_name.upper()
        )
        texts.append(
            f"{generate_prose(seed, 20)} {mention}. {rng.choice(NEGATIVE_EXAMPLES)}. {generate_prose(-seed, 9)}"
        )
    replaced_rows = collect_sorted_tuples(
        replace_entities(documents(spark, texts), "key"), "doc_id", "text"
    )

    token_pairs = [
        pair
        for before, (_, after) in zip(texts, replaced_rows, strict=True)
        for pair in zip(re.split(r"\b", before), re.split(r"\b", after), strict=True)
    ]
    injected_names = {name.lower() for name in GIVEN_NAMES + FAMILY_NAMES}
    mentions = [
        (old, new)
        for old, new in token_pairs
        if old.lower() in injected_names and not old.islower()
    ]
    replacements = [
        (old.lower(), new.lower()) for old, new in token_pairs if old != new
    ]
    assert (
        sum(old != new for old, new in mentions)
        == len(replacements)
        >= 0.95 * len(mentions)
    )
    surrogates = dict(replacements)
    assert len(set(replacements)) == len(surrogates) == len(set(surrogates.values()))
    assert injected_names.isdisjoint(surrogates.values())


def test_lookup_table_adds_custom_names_and_genders(unbroadcast):
    texts = [
        "we saw Rose Hill and Xochitl",
        "a rose on a hill",
        "the hill rose",
        "Rose is red",
    ]
    name_rows = [
        ("ROSE", "female"),
        ("Xochitl", None),
        (None, "male"),
        ("Unused", "male"),
    ]
    names_df = create_dataframe(unbroadcast, name_rows, "name string, gender string")
    replaced_df = replace_entities(documents(unbroadcast, texts), "key", names=names_df)
    (_, first_text, kinds), *other_rows = collect_sorted_tuples(
        replaced_df, "doc_id", "text", "replacements.kind"
    )
    assert re.fullmatch(
        r"we saw [A-Z]..a (?!Hill)\w{4} and (?!Xochitl)\w{7}", first_text
    )
    assert kinds == ["given_name", "surname", "surname"]
    assert [text for _, text, _ in other_rows] == texts[1:]


def test_generates_synthetic_given_names_when_builtin_list_is_exhausted(spark):
    entities = [("given_name", name.lower(), "female") for name in ALL_GIVEN_NAMES]
    entities_df = create_dataframe(
        spark, entities, "kind string, entity string, gender string"
    )
    surrogates = {
        name
        for (name,) in collect_sorted_tuples(
            assign_surrogates(entities_df, "key"), "surrogate"
        )
    }
    assert len(surrogates) == len(entities) and {
        name[-1] for name in surrogates
    } == set("aаα")
    assert surrogates.isdisjoint(entity for _, entity, _ in entities)
