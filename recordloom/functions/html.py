"""Text extraction from HTML pages."""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from recordloom.functions.arrays import coalesce_empty
from recordloom.functions.columns import ColumnOrName
from recordloom.functions.text import squeeze_spaces

# Matches the rest of a tag after its name. Quoted attribute values may contain ">".
_TAG_END = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_TAG_NAME_END = r"(?=[\s/>])"
_HIDDEN_CONTENT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z))"
)
_OTHER_TAG = rf"<(?:/?[A-Za-z]{_TAG_END}|[!?][^>]*+>)"
_PARAGRAPH = rf"(?i)<p{_TAG_NAME_END}{_TAG_END}((?:[^<]++|(?!</?p{_TAG_NAME_END})(?:{_OTHER_TAG}|<))*+)"


def paragraphs(page: ColumnOrName) -> Column:
    """Extract the text of each non-empty `p` element, up to the next opening or closing `p` tag.

    Removes comments, scripts, styles and tags, decodes entities and collapses whitespace.
    """
    raw_paragraphs = regexp_extract_all(
        regexp_replace(page, _HIDDEN_CONTENT, ""), lit(_PARAGRAPH), 1
    )
    encoded = transform(
        raw_paragraphs, lambda text: regexp_replace(text, _OTHER_TAG, "")
    )
    # Only send paragraphs that may contain entities to the Python UDF; pass null for the rest.
    with_entities = transform(encoded, lambda text: when(text.contains("&"), text))
    decoded = arrow_udf(_decode_entities, "array<string>")(with_entities)
    texts = zip_with(
        decoded,
        encoded,
        lambda unescaped, original: squeeze_spaces(coalesce(unescaped, original)),
    )
    return array_remove(coalesce_empty(texts), "")


def _decode_entities(pages: pa.Array) -> pa.Array:
    decoded = [
        [text and html.unescape(text) for text in page or []]
        for page in pages.to_pylist()
    ]
    return pa.array(decoded, pa.list_(pa.string()))
