"""Consistent, keyed pseudonymisation of PII using built-in Spark functions."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    join_results,
    pack_passthrough,
    unpack_passthrough,
)
from recordloom.llm.entities import (
    ALL_GIVEN_NAMES,
    GIVEN_NAMES,
    canonicalise_entity,
    has_structured_entities,
    mention_pattern,
    parse_mention,
    titled_given_names,
)
from recordloom.llm.names import find_names, may_contain_names
from recordloom.llm.surrogate_formats import generate_surrogate, match_formatting
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    union_all,
)
from recordloom.operators.joins import join_dimension

_ENTITY = ["kind", "entity"]
_GENDERS = ("female", "male")
_REPLACEMENTS = "array<struct<kind: string, surrogate: string>>"


def replace_entities(
    docs: DataFrame,
    key: str,
    *,
    carry: PassthroughColumns = DOC_ID,
    names: DataFrame | None = None,
) -> DataFrame:
    """Replace the PII entities in `text` with surrogates and list them in `replacements`.

    Names, street, e-mail and IP addresses, phone, card, account and identity numbers and secrets
    are replaced with values of the same kind, gender, script and format. The mapping is one-to-one
    across the corpus, and all spellings of an entity share a surrogate. Surrogates never collide
    with a detected entity or with a capitalised candidate word that is left unchanged.

    Names are detected from titles, a short built-in list and word usage in the corpus. `names` is
    a lookup table of any size that extends the list, with a `name` column and an optional `gender`
    (female or male). The gender of any other given name is inferred from titles by majority vote
    across texts, and is null on a tie.

    Anyone with `key` can run a dictionary attack, and an equally sensitive hash appears in the
    query plan, so protect Spark's logs like the corpus itself. Only texts that may contain entities
    are shuffled, and hot entities are salted.

    Null, empty and entity-free texts are returned unchanged. Texts are scanned in full regardless
    of length. Duplicate rows get identical results. Output columns overwrite passthrough columns of
    the same name. Empty input produces empty output.
    """
    texts = pack_passthrough(docs, carry, col("text").cast("string"))
    text = col("text")
    if names is not None:
        gender = (
            col("gender") if "gender" in names.columns else lit(None).cast("string")
        )
        names = names.select(lower("name").alias("word"), gender.alias("gender"))
    is_candidate = may_contain_names(text) | has_structured_entities(text)
    helper_columns = {
        "row": monotonically_increasing_id(),
        "shaped": has_structured_entities(text),
    }
    candidates = materialize(texts.filter(is_candidate).withColumns(helper_columns))
    detected_names, capitalised_words = find_names(candidates, texts, names)
    candidates = join_results(candidates, detected_names, "row", spread_by="row")
    has_entities = col("shaped") | isnotnull("names")
    text_with_names = when(isnotnull("names"), text)
    split_texts = materialize(
        candidates.filter(has_entities)
        .withColumn("pattern", mention_pattern(col("names")))
        .select(
            "carried",
            "row",
            split("text", col("pattern")).alias("gaps"),
            regexp_extract_all("text", "pattern", 0).alias("mentions"),
            *[
                titled_given_names(text_with_names, gender).alias(gender)
                for gender in _GENDERS
            ],
        )
    )
    mentions = materialize(_extract_mentions(split_texts))
    reserved = capitalised_words.selectExpr("'surname' AS kind", "word AS surrogate")
    surrogate_lookup = assign_surrogates(
        _deduplicate_entities(mentions, split_texts, names), key, reserved
    )
    mapped_mentions = join_dimension(
        mentions, surrogate_lookup, _ENTITY, spread_by=["row", "place"]
    )

    formatted = match_formatting(col("kind"), col("surrogate"), col("value"))
    surrogate = coalesce(formatted, "value").alias("surrogate")
    kind = expr("if(gender IS NULL, kind, 'given_name') AS kind")
    changes = sort_array(collect_list(struct("place", kind, "cue", surrogate)))
    segments = zip_with(
        "gaps",
        "changes",
        lambda gap, change: concat_ws("", gap, change["cue"], change["surrogate"]),
    )
    entity_changes = F.filter("changes", lambda change: change["kind"].isNotNull())
    rewritten = split_texts.join(
        mapped_mentions.groupBy("row").agg(changes.alias("changes")), "row"
    ).select(
        "carried",
        array_join(segments, "").alias("text"),
        transform(
            entity_changes, lambda change: change.dropFields("place", "cue")
        ).alias("replacements"),
    )
    without_entities = texts.filter(~is_candidate).union(
        candidates.filter(~has_entities).select(texts.columns)
    )
    unchanged = without_entities.withColumn("replacements", array().cast(_REPLACEMENTS))
    return unpack_passthrough(unchanged.unionByName(rewritten), "text", "replacements")


def assign_surrogates(
    entities: DataFrame, key: str, reserved: DataFrame | None = None
) -> DataFrame:
    """Assign a unique, gender-matched `surrogate` to each distinct `kind` and canonical `entity`.

    Each round generates a candidate for every pending entity. A candidate is rejected if it
    collides with a real entity, a `reserved` or already assigned surrogate, or the candidate of an
    entity that sorts earlier. Those entities are retried in the next round. Given names and
    surnames share a namespace. Once a format's values are exhausted, retries generate longer
    values, so the loop always terminates. The `gender` column is optional.
    """
    gender = col("gender") if "gender" in entities.columns else lit(None).cast("string")
    pending = materialize(entities)
    excluded = [
        pending.selectExpr("kind", "entity AS surrogate"),
        *filter(None, [reserved]),
    ]
    given_names = [name.lower() for name in ALL_GIVEN_NAMES]
    is_ambiguous = (col("kind") == "surname") & col("surrogate").isin(given_names)
    # Unavailable values have a null entity, so they sort ahead of any candidate.
    namespace = expr("if(kind = 'given_name', 'surname', kind)")
    is_first = (
        row_number().over(Window.partitionBy(namespace, "surrogate").orderBy("entity"))
        == 1
    )

    surrogate = generate_surrogate(
        col("kind"), col("entity"), gender, key, col("attempt")
    )
    assigned = []
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt)).withColumn(
            "surrogate", surrogate
        )
        unavailable = [*excluded, *(df.drop("entity") for df in assigned)]
        combined = union_all([candidates.drop("attempt"), *unavailable])
        flagged = combined.withColumn("free", is_first & ~is_ambiguous).filter(
            "entity IS NOT NULL"
        )
        results, n_collisions = materialize_with_metrics(flagged, "count_if(NOT free)")
        assigned.append(results.filter("free").drop("free"))
        if not n_collisions:
            return union_all(assigned)
        pending = results.filter("NOT free").select(entities.columns)


def _deduplicate_entities(
    mentions: DataFrame, split_texts: DataFrame, names: DataFrame | None
) -> DataFrame:
    """Return the distinct entities with their `gender`. Name lists take precedence over titles.

    Kinds are based on spelling, so a given name outside the built-in list has the kind `surname`.
    """
    votes = []
    for gender, sign in zip(_GENDERS, (1, -1)):
        votes.append(
            split_texts.select(explode(gender).alias("entity"), lit(sign).alias("vote"))
        )
        if names is not None:
            listed_names = names.filter(col("gender") == gender)
            votes.append(
                listed_names.selectExpr("word AS entity", f"{sign << 32} AS vote")
            )
    votes = [df.withColumn("kind", lit("surname")) for df in votes]
    female_names = " ".join(
        group for (_, gender), group in GIVEN_NAMES.items() if gender == "female"
    )
    built_in_vote = when(col("entity").isin(female_names.lower().split()), 1).otherwise(
        -1
    )
    score = when(col("kind") == "given_name", built_in_vote).otherwise(F.sum("vote"))
    gender = when(score > 0, "female").when(score < 0, "male").alias("gender")
    return (
        union_all([mentions.select(_ENTITY).dropna(), *votes])
        .groupBy(_ENTITY)
        .agg(gender, bool_or(isnull("vote")).alias("mentioned"))
        .filter("mentioned")
        .drop("mentioned")
    )


def _extract_mentions(split_texts: DataFrame) -> DataFrame:
    exploded = split_texts.select(
        "row", posexplode("mentions").alias("place", "mention")
    )
    parsed = exploded.select("*", inline(array(parse_mention(col("mention")))))
    with_values = parsed.withColumn("value", substr("mention", length("cue") + 1)).drop(
        "mention"
    )
    return with_values.withColumn(
        "entity", canonicalise_entity(col("kind"), col("value"))
    )
