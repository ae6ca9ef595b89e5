"""An inverted index with product-quantised residuals (Jégou, Douze and Schmid, 2011).

The coarse quantiser is itself a product quantiser over two halves (Babenko and Lempitsky, 2012),
so k centroids per half give k² inverted lists, keeping the lists short and the model small.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_WIDTH = 8
_CODEBOOK_SIZE = 256
_POINTS_PER_CENTROID = 8
_KMEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 2_000
_HOLDOUT_DIVISOR = 8
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class Quantiser:
    """Codebooks of shape (subspaces, centroids, width) and the number of lists probed per query."""

    coarse: np.ndarray
    fine: np.ndarray
    probes: int

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Truncate or pad unit vectors to the index dimension. This never increases a distance."""
        return _pad_or_truncate(unit_vectors, 2 * self.coarse.shape[2])

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the lists to probe per point, nearest first. The first is its assigned list."""
        if len(points) > _ROWS_PER_BATCH:
            return np.concatenate(
                [self.nearest_lists(batch) for batch in np.array_split(points, 2)]
            )
        n_centroids = self.coarse.shape[1]
        ranks = np.arange(1, min(n_centroids, self.probes) + 1)
        # A pair of centroids ranked i and j in their halves has an overall rank of at least i·j.
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        list_ids, totals = 0, 0
        for half, codebook, rank in zip(np.hsplit(points, 2), self.coarse, rank_pairs):
            distances = squared_distances(half, codebook)
            nearest = np.argsort(distances, 1)[:, rank]
            list_ids = list_ids * n_centroids + nearest
            totals = totals + np.take_along_axis(distances, nearest, 1)
        return np.take_along_axis(
            list_ids, np.argsort(totals, 1, stable=True)[:, : self.probes], 1
        )

    def residuals(self, points: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Subtract the centroids of the given inverted lists from the points."""
        first, second = np.divmod(list_ids, self.coarse.shape[1])
        return points - np.hstack([self.coarse[0][first], self.coarse[1][second]])

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's codes, one per subspace, and its reconstruction error."""
        subspaces = np.hsplit(residuals, len(self.fine))
        codes = [
            _assign_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self.fine)
        ]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.fine)]
        )
        return np.stack(codes, 1).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def asymmetric_distances(
        self, residuals: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from codes to exact queries via per-subspace lookup tables."""
        totals = np.zeros((len(codes), len(residuals)), np.float32)
        for subspace, codebook, code in zip(
            np.hsplit(residuals, len(self.fine)), self.fine, codes.T
        ):
            totals += squared_distances(codebook, subspace)[code]
        return totals


def train_quantiser(
    unit_vectors: np.ndarray, lists: int, cosine: float, recall: float
) -> Quantiser:
    """Train an index of about `lists` inverted lists on a sample and calibrate its probe count.

    Part of the sample is held out as queries. Worst-case neighbours, at a similarity of exactly
    `cosine`, are generated by rotating each query in a random direction, towards a random training
    vector, and towards its nearest one. The probe count grows until all three cases meet `recall`.
    """
    rng = np.random.default_rng(0)
    sample = _pad_or_truncate(
        unit_vectors, SUBSPACE_WIDTH * math.ceil(unit_vectors.shape[1] / SUBSPACE_WIDTH)
    )
    held_out, points = np.split(sample, [len(sample) // _HOLDOUT_DIVISOR])
    n_centroids = math.ceil(math.sqrt(lists))
    index = Quantiser(
        _train_codebooks(points, 2, n_centroids, rng), np.empty(0), probes=1
    )
    residuals = index.residuals(points, index.nearest_lists(points)[:, 0])
    fine = _train_codebooks(
        residuals, points.shape[1] // SUBSPACE_WIDTH, _CODEBOOK_SIZE, rng
    )

    queries = rng.choice(held_out if len(held_out) else points, _CALIBRATION_PAIRS)
    noise = rng.standard_normal(queries.shape)
    for target in (
        noise,
        rng.choice(points, _CALIBRATION_PAIRS),
        points[_assign_centroids(queries, points)],
    ):
        # Add jitter so the rotation direction is defined even when the target equals the query.
        target = target + 1e-6 * noise
        orthogonal = normalise_vectors(
            target - np.sum(target * queries, 1, keepdims=True) * queries
        )
        neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        assigned_lists = index.nearest_lists(np.vstack([neighbours, queries]))[:, :1]
        while (
            index.nearest_lists(np.vstack([queries, neighbours])) == assigned_lists
        ).any(1).mean() < recall:
            index = replace(index, probes=math.ceil(1.25 * index.probes))
    return replace(index, fine=fine)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise_to_bytes(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise the directions of unit vectors to int8 and return them with each vector's error."""
    quantised = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(1, keepdims=True)
    ).astype(np.int8)
    return quantised, np.linalg.norm(
        normalise_vectors(quantised) - unit_vectors, axis=1
    ).astype(np.float32)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    return (
        np.square(left).sum(1)[:, None] - 2 * left @ right.T + np.square(right).sum(1)
    )


def _pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    truncated = vectors[:, :width].astype(np.float32)
    return np.pad(truncated, [(0, 0), (0, width - truncated.shape[1])])


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(1) / 2
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(1) for batch in batches]
    )


def _train_codebooks(
    points: np.ndarray, n_subspaces: int, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's k-means in each subspace, using fewer centroids if the sample is small."""
    n_centroids = min(n_centroids, math.ceil(len(points) / _POINTS_PER_CENTROID))
    codebooks = []
    for subspace in map(np.ascontiguousarray, np.hsplit(points, n_subspaces)):
        centroids = subspace[rng.choice(len(subspace), n_centroids, replace=False)]
        for _ in range(_KMEANS_ITERATIONS):
            labels = _assign_centroids(subspace, centroids)
            counts = np.bincount(labels, minlength=n_centroids)
            sums = np.stack(
                [np.bincount(labels, column, n_centroids) for column in subspace.T], 1
            )
            centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        codebooks.append(centroids)
    return np.stack(codebooks)
