"""Document schemas declared as a list of dotted paths with types."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from recordloom.sources.landing import FILE_ORDER, read_landing_csv

# Spark types by template type name (case-insensitive).
FIELD_TYPES = {
    "string": StringType(),
    "text": StringType(),
    "boolean": BooleanType(),
    "integer": LongType(),
    "double": DoubleType(),
    "date": DateType(),
}


def read_template(spark: SparkSession, source: str, root: str) -> StructType:
    """Read the schema of `root` documents from `property,type` CSV template files.

    A path's first occurrence sets its position and its last sets its type. Only those two rows are
    collected, so the collected data scales with the schema rather than the file size.
    """
    records = read_landing_csv(spark, source, "template", ["property", "type"])
    line = F.struct(*FILE_ORDER, "type")
    first_and_last = (
        records.filter(col("property").startswith(f"{root}."))
        .groupBy("property")
        .agg(array(F.min(line), F.max(line)).alias("ends"))
        .select("property", inline("ends"))
    )
    return schema_from_paths(
        first_and_last.orderBy(*FILE_ORDER).select("property", "type").collect(), root
    )


def schema_from_paths(properties: Iterable[tuple[str, str]], root: str) -> StructType:
    """Build a schema from paths such as `product.coverage(6).limits().limit_type`.

    A segment with parentheses is an array. Paths of other roots and `CONTROL` lines are skipped.
    """
    declarations = [
        (path.split(".")[1:], type_name)
        for path, type_name in properties
        if path.startswith(f"{root}.") and "CONTROL" not in path
    ]
    return _build_struct_type(declarations)


def _build_struct_type(declarations: list[tuple[list[str], str]]) -> StructType:
    by_name: dict[str, list[tuple[list[str], str]]] = {}
    for segments, type_name in declarations:
        by_name.setdefault(re.sub(r"\(.*\)", "", segments[0]), []).append(
            (segments, type_name)
        )

    struct = StructType()
    for name, entries in by_name.items():
        nested = [
            (segments[1:], type_name) for segments, type_name in entries if segments[1:]
        ]
        data_type = (
            _build_struct_type(nested) if nested else _field_type(name, entries[-1][1])
        )
        is_array = any("(" in segments[0] for segments, _ in entries)
        struct.add(name, ArrayType(data_type) if is_array else data_type)
    return struct


def _field_type(name: str, type_name: str | None) -> DataType:
    try:
        return FIELD_TYPES[(type_name or "").strip().lower()]
    except KeyError:
        raise ValueError(
            f"property {name} has the unknown type {type_name!r}"
        ) from None
