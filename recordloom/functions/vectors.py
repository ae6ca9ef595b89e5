"""Double-precision vector operations for embeddings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exists,
    forall,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from recordloom.functions.columns import ColumnOrName, holds


def is_finite(number: Column) -> Column:
    """Check that a number is not null, infinite or NaN."""
    return holds(F.abs(number) < math.inf)


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check that a vector is valid for cosine similarity: correctly sized, finite and non-zero."""
    is_well_formed = (size(vector) == dimensions) & forall(vector, is_finite)
    return is_well_formed & exists(vector, lambda element: element != 0)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product, returning null if either vector is null."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute cosine similarity rescaled to the range [0, 1]."""
    return (
        1 + try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    ) / 2
