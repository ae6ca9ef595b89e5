"""Executor-side operations on text index blocks: building posting lists and top-k search.

Once a query has k hits, their scores set a pruning threshold. Blocks whose upper bounds sum to less
are skipped. In other blocks, non-essential terms generate no candidates, because their combined
contribution cannot reach the threshold (MaxScore; Turtle and Flood, 1995). Final scores still
include every term.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordloom.operators.relevance import term_frequency_weight

POSTING_LISTS_SCHEMA = """
    word string, block int, holders bigint, most_occurrences int, least_spacing double,
    doc_id array<bigint>, occurrences array<int>, doc_words array<int>
"""
SEARCH_RESULTS_SCHEMA = (
    "id bigint, scored bigint, doc_id array<bigint>, score array<double>"
)

# A query's non-essential terms together contribute at most this fraction of the threshold.
_WEAK_SHARE = 0.5


class RankingConfig(NamedTuple):
    """The hit limit per query, the precision at which scores tie, and the mean document length."""

    limit: int
    decimals: int
    mean_length: float


def inverted(block: pa.Table) -> pa.Table:
    """Build a posting list, sorted by document id, for each term in a block's `words`.

    Each list's upper bound is stored as two statistics that stay valid as the mean document
    length changes.
    """
    block = block.sort_by("doc_id")
    encoded = pc.list_flatten(block["words"]).combine_chunks().dictionary_encode()
    parent_indices = pc.list_parent_indices(block["words"].combine_chunks()).to_numpy()
    keys = encoded.indices.to_numpy().astype(np.int64) * len(block) + parent_indices
    keys, counts = np.unique(keys, return_counts=True)
    term_indices, doc_indices = np.divmod(keys, len(block))
    offsets = np.searchsorted(
        term_indices, np.arange(len(encoded.dictionary) + 1)
    ).astype(np.int32)
    postings = {
        "doc_id": block["doc_id"].to_numpy()[doc_indices],
        "occurrences": counts.astype(np.int32),
        "doc_words": block["doc_words"].to_numpy()[doc_indices],
    }
    term_stats = {
        "word": encoded.dictionary,
        "block": pa.repeat(block["block"][0], len(encoded.dictionary)),
        "holders": np.diff(offsets).astype(np.int64),
        "most_occurrences": np.maximum.reduceat(postings["occurrences"], offsets[:-1]),
        "least_spacing": np.minimum.reduceat(
            postings["doc_words"] / counts, offsets[:-1]
        ),
    }
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in postings.items()
    }
    return pa.table(term_stats | lists)


def search_blocks(
    queries: pa.Table, blocks: pa.Table, config: RankingConfig
) -> pa.Table:
    """Return the top-k documents for each query's `terms`, and the number of documents `scored`."""
    terms = pc.list_flatten(queries["terms"]).combine_chunks()
    offsets = np.cumsum(pc.list_value_length(queries["terms"]).to_numpy())[:-1]
    searches = [
        _TopKSearch(weights, config)
        for weights in np.split(terms.field("worth").to_numpy(), offsets)
    ]
    for lists in blocks["lists"]:
        block = _PostingBlock(lists.values, config.mean_length)
        list_indices = (
            pc.index_in(terms.field("word"), block.words).fill_null(-1).to_numpy()
        )
        for search, query_list_indices in zip(
            searches, np.split(list_indices, offsets)
        ):
            search.visit(block, query_list_indices)
    return pa.table(
        {
            "id": queries["id"],
            "scored": [search.scored for search in searches],
            "doc_id": [search.doc_ids for search in searches],
            "score": [search.scores for search in searches],
        }
    )


class _PostingBlock:
    """A block's concatenated posting lists. Lists and documents are addressed by local index."""

    def __init__(self, lists: pa.StructArray, mean_length: float):
        doc_ids, term_frequencies, doc_lengths = (
            lists.field(name).flatten().to_numpy()
            for name in ("doc_id", "occurrences", "doc_words")
        )
        self.words = lists.field("word")
        self.peaks = lists.field("peak").to_numpy()
        self.doc_ids, self._documents = np.unique(doc_ids, return_inverse=True)
        self._sizes = lists.field("doc_id").value_lengths().to_numpy()
        self._ends = np.cumsum(self._sizes)
        self._keys = self._key(
            np.repeat(np.arange(len(lists)), self._sizes), self._documents
        )
        self._weights = term_frequency_weight(
            term_frequencies, doc_lengths, mean_length
        )

    def accumulate(self, lists: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
        """Sum the score contributions of the given posting lists for every document."""
        sizes = self._sizes[lists]
        posting_indices = np.arange(sizes.sum()) + np.repeat(
            self._ends[lists] - np.cumsum(sizes), sizes
        )
        contributions = self._weights[posting_indices] * np.repeat(term_weights, sizes)
        return np.bincount(
            self._documents[posting_indices], contributions, len(self.doc_ids)
        )

    def look_up(
        self, lists: np.ndarray, term_weights: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Sum the score contributions of the given posting lists for the selected documents."""
        lookup_keys = self._key(lists[:, None], doc_indices)
        posting_indices = np.searchsorted(self._keys[:-1], lookup_keys)
        return (
            term_weights[:, None]
            * self._weights[posting_indices]
            * (self._keys[posting_indices] == lookup_keys)
        ).sum(0)

    def _key(self, lists: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        return lists.astype(np.int64) * len(self.doc_ids) + doc_indices


class _TopKSearch:
    """The running top-k documents for one query, in descending score order."""

    def __init__(self, term_weights: np.ndarray, config: RankingConfig):
        self._worth = term_weights
        self._limit = config.limit
        self._unit = 10.0**-config.decimals
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.scored = 0

    def visit(self, block: _PostingBlock, list_indices: np.ndarray) -> None:
        """Update the top k from a block, given each term's posting list index (-1 if absent)."""
        lists = list_indices[list_indices >= 0]
        term_weights = self._worth[list_indices >= 0]
        upper_bounds = term_weights * block.peaks[lists]
        threshold = self._bar(self.scores)
        if upper_bounds.sum() <= threshold:
            return
        term_order = np.argsort(-upper_bounds)
        lists = lists[term_order]
        term_weights = term_weights[term_order]
        # Upper bound on the combined contribution of each term and all terms after it.
        suffix_bounds = np.append(np.cumsum(upper_bounds[term_order][::-1])[::-1], 0)

        if not threshold:
            top_terms = slice(len(lists) // 2 + 1)
            seed_docs = np.argsort(
                -block.accumulate(lists[top_terms], term_weights[top_terms])
            )[: self._limit]
            threshold = self._bar(block.look_up(lists, term_weights, seed_docs))
        num_essential = np.count_nonzero(suffix_bounds > _WEAK_SHARE * threshold)
        partial_scores = block.accumulate(
            lists[:num_essential], term_weights[:num_essential]
        )
        candidates = np.flatnonzero(
            partial_scores + suffix_bounds[num_essential] > threshold
        )
        scores = partial_scores[candidates] + block.look_up(
            lists[num_essential:], term_weights[num_essential:], candidates
        )
        self._keep_best(block.doc_ids[candidates], scores)
        self.scored += np.count_nonzero(partial_scores)

    def _bar(self, scores: np.ndarray) -> float:
        """Derive the pruning threshold from exact scores, leaving a margin for ties."""
        return (
            max(0.0, scores.min() - 2 * self._unit)
            if len(scores) >= self._limit
            else 0.0
        )

    def _keep_best(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((doc_ids, -np.rint(scores / self._unit)))[
            : self._limit
        ]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
