"""Load and search the product catalog, which is delivered as CSV files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
    substring,
    when,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.columns import all_of
from recordloom.functions.text import words
from recordloom.operators.execution import materialize
from recordloom.operators.ordering import number_rows
from recordloom.sources.landing import FILE_ORDER, read_landing_csv, get_latest_records
from recordloom.sources.store import Store

CATALOG_FIELDS = (
    "sku_nbr",
    "product_name",
    "model_number",
    "category",
    "gender",
    "size",
    "price",
)
SIZES_BY_INITIAL = {"L": "Large", "M": "Medium", "S": "Small"}


class ShoppingRequest(NamedTuple):
    """A shopper's search: a prompt that may contain an image URL, and unnormalized filters."""

    prompt: str
    gender: str | None = None
    size: str | None = None
    price_range: tuple[float, float] | None = None

    def image_url(self) -> str | None:
        """Return the first URL in the prompt, if any."""
        return next(
            (token for token in self.prompt.split() if token.startswith("http")), None
        )

    def keywords(self) -> list[str]:
        """Return the prompt's non-URL tokens in lowercase."""
        return [
            token.lower()
            for token in self.prompt.split()
            if not token.startswith("http")
        ]

    def accepts(self) -> Column:
        """Build a product predicate from the gender, size and price filters."""
        conditions = []
        if self.gender:
            normalized_gender = (
                "Female" if self.gender.upper().startswith("F") else "Male"
            )
            conditions.append(col("gender") == normalized_gender)
        if size := SIZES_BY_INITIAL.get((self.size or "")[:1].upper()):
            conditions.append(col("size") == size)
        if self.price_range:
            low, high = self.price_range
            conditions += [col("price") > low, col("price") <= high]
        return all_of(conditions)


STANDARD_REQUESTS = (
    ShoppingRequest(
        "https://img.example/a.png green sweater", gender="f", price_range=(10, 80)
    ),
    ShoppingRequest("blue scarf", gender="men", size="large"),
    ShoppingRequest("Crème lotion", size="xl", price_range=(0, 50)),
)


def read_catalog_records(spark: SparkSession, source: str) -> DataFrame:
    """Read all catalog records, setting unparseable `sku_nbr` and `price` values to null."""
    records = read_landing_csv(spark, source, "catalog", CATALOG_FIELDS)
    return records.withColumns(
        {"sku_nbr": parsing.integer("sku_nbr"), "price": parsing.number("price")}
    )


def read_latest_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest catalog record for each SKU."""
    return get_latest_records(read_catalog_records(spark, source), "sku_nbr")


@job
def catalog_sku_load(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    first_number: int = 1_000_000,
) -> DataFrame:
    """Load the catalog into `products`, giving each record an ID, a short name and a SKU code."""
    records = number_rows(
        materialize(read_catalog_records(spark, source)), [], FILE_ORDER, "number"
    )
    sequence_number = (col("number") + (first_number - 1)).cast("string")
    name_prefix = expr("left(replace(coalesce(product_name, ''), ' '), 20)")
    model = coalesce("model_number", lit("00000"))
    products = (
        records.withColumn("product_id", concat(lit("SKU"), sequence_number))
        .withColumn("short_name", concat_ws("_", name_prefix, "product_id"))
        .withColumn(
            "sku_code",
            concat_ws("-", substring("short_name", 1, 2), model, "product_id"),
        )
        .drop("number")
    )
    return (
        Store(spark, output)
        .replace("products", products)
        .select(
            "product_id", "sku_nbr", "product_name", "price", "short_name", "sku_code"
        )
    )


@job
def catalog_prompt_filter(
    spark: SparkSession,
    source: str,
    *,
    requests: Sequence[ShoppingRequest] = STANDARD_REQUESTS,
) -> DataFrame:
    """Find the products that match each shopping request's filters and at least one keyword."""
    result_structs = []
    for request_number, fields in enumerate(requests, start=1):
        request = ShoppingRequest(*fields)
        keywords = lit(request.keywords()).cast("array<string>")
        match_count = when(
            request.accepts(), F.size(array_intersect(keywords, "name_words"))
        )
        result_structs.append(
            struct(
                lit(request_number).alias("request_nbr"),
                "sku_nbr",
                lit(request.image_url()).cast("string").alias("image_url"),
                match_count.alias("hits"),
            )
        )
    products = read_latest_products(spark, source).withColumn(
        "name_words", words("product_name")
    )
    return products.select(inline(array(*result_structs))).filter("hits > 0")
