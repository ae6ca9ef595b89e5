"""Text extraction from PDF files using a caller-supplied reader."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, split, transform

from recordloom.functions.columns import ColumnOrName
from recordloom.functions.text import squeeze_spaces

# Returns a file's text with blank lines between paragraphs, or raises ValueError.
PdfReader = Callable[[bytes], str]


def paragraphs(content: ColumnOrName, reader: PdfReader) -> Column:
    """Extract a PDF's paragraphs with whitespace collapsed, or return null if it is unreadable."""

    def try_extract_text(pdf_bytes: bytes | None) -> str | None:
        try:
            return None if pdf_bytes is None else reader(pdf_bytes)
        except ValueError:
            return None

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_extract_text, batch.to_pylist()), pa.string())

    blocks = split(arrow_udf(extract_batch, "string")(content), r"\n\s*\n")
    return array_remove(transform(blocks, lambda block: squeeze_spaces(block)), "")
