"""Brute-force reference implementations for verifying the operators."""

import math
from collections import Counter


def find_components(edges: list[tuple]) -> list[set]:
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(set(edge).union(*overlapping))
    return components


def great_circle_m(start: tuple, end: tuple) -> float:
    """Return the great-circle distance in metres, using chord length to avoid the formula under test."""

    def to_cartesian(longitude, latitude):
        lon_rad = math.radians(longitude)
        lat_rad = math.radians(latitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_378_100
        * math.asin(min(1, math.dist(to_cartesian(*start), to_cartesian(*end)) / 2))
    )


def bm25(texts: list[str | None], query: str) -> dict[int, float]:
    documents = {doc_id: text.split() for doc_id, text in enumerate(texts) if text}
    avg_doc_length = sum(map(len, documents.values())) / len(documents)
    scores = Counter()
    for term in set(query.split()):
        postings = {
            doc_id: tokens.count(term)
            for doc_id, tokens in documents.items()
            if term in tokens
        }
        idf = math.log(
            1 + (len(documents) - len(postings) + 0.5) / (len(postings) + 0.5)
        )
        for doc_id, tf in postings.items():
            scores[doc_id] += (
                idf
                * tf
                / (tf + 1.2 * (0.25 + 0.75 * len(documents[doc_id]) / avg_doc_length))
            )
    return scores


def scaled_cosine_similarity(left: list[float], right: list[float]) -> float:
    """Return the cosine similarity rescaled to [0, 1]."""
    dot_product = math.fsum(a * b for a, b in zip(left, right))
    return (1 + dot_product / math.hypot(*left) / math.hypot(*right)) / 2


def rank_top_k(scores: dict[int, float], limit: int, decimals: int = 9) -> list[tuple]:
    """Return the top `limit` (id, score, rank) tuples, ranked from 1 with ties broken by lowest id."""
    ranked = sorted(scores.items(), key=lambda hit: (-round(hit[1], decimals), hit[0]))
    return [(*hit, rank) for rank, hit in enumerate(ranked[:limit], start=1)]
