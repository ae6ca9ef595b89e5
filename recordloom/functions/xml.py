"""Functions for parsing XML records without a schema.

`from_xml` requires a schema and discards element order, positions and namespaces, so a small UDF
instead flattens the elements into an array that Spark's built-in functions can process.
"""

from collections import defaultdict
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    get,
    lit,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from recordloom.functions import parsing
from recordloom.functions.columns import ColumnOrName, column

TEXT_FIELD = "_text"
NAMESPACE_FIELD = "_ns"

_ATTRIBUTE = StructType().add("name", "string").add("value", "string")
ELEMENTS_TYPE = ArrayType(
    StructType()
    .add("path", "string")
    .add("name", "string")
    .add("namespace", "string")
    .add("text", "string")
    .add("attributes", ArrayType(_ATTRIBUTE))
    .add("children", ArrayType(IntegerType()))
)
_ARROW_ELEMENTS_TYPE = to_arrow_type(ELEMENTS_TYPE)


def parse_elements(record: ColumnOrName) -> Column:
    """Return a record's elements in document order, root first, or null if it is malformed.

    Names are local names. `path` is relative to the root, e.g. `Claim[1]/Note[2]`. `text` is
    the trimmed text before the first child, or null if blank. `children` holds zero-based
    indices into the array.
    """
    return arrow_udf(_parse_batch, ELEMENTS_TYPE)(record)


def get_element_fields(element: Column) -> Column:
    """Return attributes and text as `(name, value)` structs, replacing `-` with `_` in names."""
    attributes = transform(
        element["attributes"],
        lambda a: a.withField("name", translate(a["name"], "-", "_")),
    )
    text = struct(lit(TEXT_FIELD).alias("name"), element["text"].alias("value"))
    return concat(
        attributes, when(element["text"].isNotNull(), array(text)).otherwise(array())
    )


def get_attribute(element: Column, name: str) -> Column:
    """Return the value of an element's attribute, or null if the attribute is missing."""
    return get(F.filter(element["attributes"], lambda a: a["name"] == name), 0)["value"]


def value_type(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Infer a field's type: boolean, integer, timestamp or string. Element text is always string."""
    return (
        when(column(name) == TEXT_FIELD, "string")
        .when(
            parsing.full_match_or_null(value, "(?i)true|false").isNotNull(), "boolean"
        )
        .when(parsing.digits(value).isNotNull(), "integer")
        .when(parsing.iso_instant(value).isNotNull(), "timestamp")
        .otherwise("string")
    )


def _parse_root(record: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(record or "")
    except ElementTree.ParseError:
        return None


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _namespace(node: ElementTree.Element) -> str | None:
    return node.tag.rpartition("}")[0][1:] or None


def _text(node: ElementTree.Element) -> str | None:
    return (node.text or "").strip() or None


def _parse_batch(records: pa.Array) -> pa.Array:
    roots = map(_parse_root, records.to_pylist())
    return pa.array(
        [None if root is None else _flatten_tree(root) for root in roots],
        _ARROW_ELEMENTS_TYPE,
    )


def _flatten_tree(root: ElementTree.Element) -> list[tuple]:
    index_by_node = {node: index for index, node in enumerate(root.iter())}
    paths, elements = {root: ""}, []
    for node in index_by_node:
        name_counts = defaultdict(int)
        for child in node:
            name = _local_name(child.tag)
            name_counts[name] += 1
            paths[child] = f"{paths[node]}/{name}[{name_counts[name]}]"
        attributes = [(_local_name(name), value) for name, value in node.items()]
        content = (_text(node), attributes, [index_by_node[child] for child in node])
        elements.append(
            (paths[node][1:], _local_name(node.tag), _namespace(node), *content)
        )
    return elements
