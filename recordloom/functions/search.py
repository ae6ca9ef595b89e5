"""Full-text search clauses as column predicates.

Text is tokenized with `words`, so matching ignores case and punctuation but is accent-sensitive.
A multi-field clause matches if any of its fields matches. Clauses never evaluate to null.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, contains, exists, lit, lower
from pyspark.sql.types import StringType, StructType

from recordloom.functions.columns import Names, all_of, any_of, holds, to_name_list
from recordloom.functions.text import tokenize_query, space_delimited_words, words


class CompoundQuery(NamedTuple):
    """A boolean query that combines search clauses.

    `must` is required and scored, `filter` is required but not scored, and `should` is optional
    and scored.
    """

    must: Sequence[Column] = ()
    filter: Sequence[Column] = ()
    should: Sequence[Column] = ()

    def matches(self) -> Column:
        """Match all required clauses, or any `should` clause if the query has only those."""
        if self.should and not (self.must or self.filter):
            return any_of(self.should)
        return all_of([*self.filter, *self.must])

    def score(self) -> Column:
        """Score a matching row by the number of `must` and `should` clauses it satisfies."""
        should_scores = (holds(clause).cast("int") for clause in self.should)
        return reduce(operator.add, should_scores, lit(len(self.must)))


def has_any_word(fields: Names, query: str) -> Column:
    """Check whether any field contains at least one query term."""
    terms = tokenize_query(query)
    return any_of(
        _contains_words(field, f" {term} ")
        for field in to_name_list(fields)
        for term in terms
    )


def has_all_words(fields: Names, query: str) -> Column:
    """Check whether any single field contains every query term. An empty query always matches."""
    terms = tokenize_query(query)
    return any_of(
        all_of(_contains_words(field, f" {term} ") for term in terms)
        for field in to_name_list(fields)
    )


def has_phrase(fields: Names, query: str) -> Column:
    """Check whether any field contains the query terms consecutively and in order."""
    phrase = " ".join(["", *tokenize_query(query), ""])
    return any_of(_contains_words(field, phrase) for field in to_name_list(fields))


def has_word_prefix(fields: Names, prefix: str) -> Column:
    """Check whether any field contains a word that starts with the prefix."""
    return any_of(
        _contains_words(field, f" {prefix.lower()}") for field in to_name_list(fields)
    )


def has_word_matching(fields: Names, pattern: str) -> Column:
    """Check whether any lowercased word in the fields fully matches the regex."""
    all_words = concat(*map(words, to_name_list(fields)))
    return exists(all_words, lambda word: word.rlike(rf"\A(?:{pattern})\z"))


def text_fields(schema: StructType) -> list[str]:
    """Return the paths of all string fields, including those in structs, for all-field searches."""
    paths = []
    for field in schema:
        if isinstance(field.dataType, StringType):
            paths.append(f"`{field.name}`")
        elif isinstance(field.dataType, StructType):
            paths += [
                f"`{field.name}`.{nested_path}"
                for nested_path in text_fields(field.dataType)
            ]
    return paths


def _contains_words(field: str, padded_terms: str) -> Column:
    # A cheap substring check rules out most rows before tokenization.
    prefilter = holds(contains(lower(field), lit(padded_terms.split(" ")[1])))
    return prefilter & contains(space_delimited_words(field), lit(padded_terms))
