"""Exact batched integer inner products using Kronecker substitution.

The same component of several candidates is biased to be non-negative and packed into separate bit
fields of one wide integer. A single multiplication by the anchor's component then covers all of
them, and summing over the components leaves each candidate's inner product in its own field.
"""

import math
from collections.abc import Iterator

import numpy as np

_WORD_BITS = 64
# Fields per arbitrary-precision Python integer, used when two fields do not fit in a machine word.
_UNBOUNDED_FIELDS = 16


def packed_inner_products(
    anchors: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the inner products of each row of `anchors` with all rows of `candidates`.

    Components are integers of any magnitude and may be stored as floats. The bit field width is
    derived from the inputs, so no field can overflow into the next.
    """
    anchors = _to_integers(anchors)
    candidates = _to_integers(candidates)
    bias = int(np.abs(candidates).max(initial=0))
    # Cauchy-Schwarz bound on the absolute value of any inner product.
    bound = math.isqrt(_max_squared_norm(anchors) * _max_squared_norm(candidates)) + 1
    field_bits = (2 * max(bound, bias)).bit_length()

    use_int64 = (
        2 * field_bits <= _WORD_BITS and anchors.dtype == candidates.dtype == np.int64
    )
    n_fields, dtype = (
        (_WORD_BITS // field_bits, np.int64)
        if use_int64
        else (_UNBOUNDED_FIELDS, object)
    )
    anchors = anchors.astype(dtype)
    shifts = np.arange(0, n_fields * field_bits, field_bits).astype(dtype)

    n_candidates, dimensions = candidates.shape
    n_words = -(-n_candidates // n_fields)
    biased = np.full((n_fields * n_words, dimensions), bias, dtype)
    biased[:n_candidates] += candidates.astype(dtype)
    packed = (
        biased.reshape(n_fields, n_words, dimensions) << shifts[:, None, None]
    ).sum(axis=0)

    # The correction removes the bias from each field and offsets negative products above zero.
    # Intermediate int64 values may wrap around, which does not affect the final bits.
    corrections = ((bound - bias * anchors.sum(axis=1))[:, None] << shifts).sum(axis=1)
    for anchor, correction in zip(anchors, corrections):
        sums = packed @ anchor + correction
        yield ((sums >> shifts[:, None]) & ((1 << field_bits) - 1)).ravel()[
            :n_candidates
        ] - bound


def _to_integers(matrix: np.ndarray) -> np.ndarray:
    """Convert to int64 if no row's sum of squares can overflow, otherwise to Python integers."""
    max_abs = int(np.abs(matrix).max(initial=0))
    if max_abs**2 * matrix.shape[1] < 2 ** (_WORD_BITS - 1):
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def _max_squared_norm(matrix: np.ndarray) -> int:
    return int((matrix * matrix).sum(axis=1).max(initial=0))
