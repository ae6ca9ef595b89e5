"""Paragraph and sentence extraction from web pages and PDF documents for search."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

from recordloom.catalog import job
from recordloom.functions import html, pdf
from recordloom.functions.pdf import PdfReader
from recordloom.functions.text import sentences
from recordloom.operators.execution import materialize, repartition_small_input
from recordloom.sources.landing import read_folder
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


def with_sentences(paragraphs: Column) -> Column:
    """Convert an array of paragraph texts to `(paragraph_nbr, raw_text, sentences)` structs."""
    return transform(
        paragraphs,
        lambda text, index: struct(
            (index + 1).alias("paragraph_nbr"),
            text.alias("raw_text"),
            sentences(text).alias("sentences"),
        ),
    )


def extract_paragraphs(
    files: DataFrame, read_pdf: PdfReader | None = None
) -> DataFrame:
    """Parse each `(file_path, content)` row with the reader for its file extension.

    Each output row has either `paragraphs` or a `rejected` reason: `unsupported_type` or
    `unreadable`.
    """
    is_pdf = col("file_path").rlike(r"(?i)\.pdf\z") & lit(read_pdf is not None)
    is_html = col("file_path").rlike(r"(?i)\.html?\z")
    # Pass each reader null for other file types: a UDF runs even when its branch is not taken.
    pdf_paragraphs = (
        pdf.paragraphs(when(is_pdf, col("content")), read_pdf) if read_pdf else None
    )
    html_paragraphs = html.paragraphs(
        when(is_html, make_valid_utf8(col("content").cast("string")))
    )
    rejection_reason = when(is_pdf, "unreadable").otherwise("unsupported_type")
    paragraph_texts = when(is_pdf, pdf_paragraphs).when(is_html, html_paragraphs)
    parsed_files = files.select(
        "file_path", with_sentences(paragraph_texts).alias("paragraphs")
    )
    return parsed_files.withColumn(
        "rejected", when(isnull("paragraphs"), rejection_reason)
    )


@job
def plan_document_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    read_pdf: PdfReader | None = None,
) -> DataFrame:
    """Extract paragraphs and sentences from the PDF and HTML files in the `source` folder.

    Writes `plan_documents` and `rejected_files`. PDF is an unsupported type unless `read_pdf`
    wraps a PDF library.
    """
    parsed_files = materialize(extract_paragraphs(read_folder(spark, source), read_pdf))
    written_tables = Store(spark, output).replace_all(
        {
            "plan_documents": parsed_files.filter("rejected IS NULL").drop("rejected"),
            "rejected_files": parsed_files.filter("rejected IS NOT NULL").drop(
                "paragraphs"
            ),
        }
    )
    return written_tables["plan_documents"].select("file_path", inline("paragraphs"))


@job
def page_paragraph_sentences(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write each page's paragraphs and sentences to `page_documents`; return a row per paragraph."""
    documents = repartition_small_input(read_table(spark, source, "pages")).select(
        "page_id", "url", with_sentences(html.paragraphs("html")).alias("paragraphs")
    )
    written_documents = Store(spark, output).replace("page_documents", documents)
    return written_documents.select("page_id", inline("paragraphs"))
