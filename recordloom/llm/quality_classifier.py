"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, transform, xxhash64

from recordloom.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    segment_sums,
)
from recordloom.llm.carrying import (
    DOC_ID,
    PassthroughColumns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.chain_field import fit_chains, marginals
from recordloom.llm.line_features import (
    LineBatch,
    extract_line_features,
    with_neighbour_features,
)
from recordloom.operators.execution import materialize

_GOOD_LINE_THRESHOLD = 0.5


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF. A model without weights is untrained and predicts 0.5 for every line."""

    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    cohesion: float = 0.0

    def good_probabilities(self, lines: LineBatch) -> np.ndarray:
        """Return the marginal probability that each non-blank line is good."""
        if self.weights is None:
            return np.full(len(lines.features), 0.5)
        design = with_neighbour_features(
            (lines.features - self.centre) / self.scale, lines.offsets
        )
        return marginals(design @ self.weights, self.cohesion, lines.offsets)


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
) -> LineQualityModel:
    """Train the CRF on whole documents whose `quality` is 0 or 1 in `labels`.

    Training uses a sample, selected by a hash of `doc_id`, of at most `max_documents` ids and
    `max_lines` lines. Labels are per document, so line labels are inferred as in multiple-instance
    learning: all lines of a good document are good; in a bad document, the lowest-scoring line is
    bad, as is every line that a per-line classifier scores below the threshold.

    Labels with a null id or quality are ignored, and an id with conflicting labels counts as bad.
    """
    features, offsets, doc_labels = _sample_training_lines(
        docs, labels, max_documents, max_lines
    )
    if not len(features):
        return LineQualityModel()
    centre = features.mean(0)
    scale = np.maximum(features.std(0), 0.1)
    scaled = ((features - centre) / scale).astype(float)
    line_labels = _infer_line_labels(scaled, offsets, doc_labels)
    weights, transition_weight = fit_chains(
        with_neighbour_features(scaled, offsets), line_labels, offsets
    )
    return LineQualityModel(centre, scale, weights, transition_weight)


def score_documents(
    docs: DataFrame, model: LineQualityModel, *, carry: PassthroughColumns = DOC_ID
) -> DataFrame:
    """Compute a quality `score` for each `text` as the length-weighted mean of its line marginals.

    `line_scores` holds each line's marginal and `good_lines` its label (good at 0.5 or above); both
    are null for a blank line. Scoring reads only the text and needs no shuffle. Null, empty and
    blank texts score 0. Texts are never truncated, duplicate rows get the same score, and empty
    input produces empty output. Output columns overwrite passthrough columns of the same name;
    other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        good_probs = model.good_probabilities(lines)
        weighted_sums = segment_sums(
            good_probs * lines.characters, lines.offsets, float
        )
        scores = weighted_sums / np.maximum(
            segment_sums(lines.characters, lines.offsets), 1
        )
        line_scores = np.zeros(len(lines.visible))
        line_scores[lines.visible] = good_probs
        return [
            scores,
            to_list_array(
                np.ma.array(line_scores, mask=~lines.visible), lines.all_offsets
            ),
        ]

    texts = pack_passthrough(docs, carry, text_or_empty())
    scored = map_texts(texts, score_batch, "score double, line_scores array<double>")
    good_lines = transform("line_scores", lambda prob: prob >= 0.5).alias("good_lines")
    return unpack_passthrough(scored, "score", "line_scores", good_lines)


def _sample_training_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample labelled documents and return their line features, line offsets and labels."""

    def extract_features(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        flattened = to_list_array(
            lines.features.ravel(), lines.offsets * lines.features.shape[1]
        )
        return [np.diff(lines.offsets), flattened]

    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = (
        doc_labels.withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    doc_features = materialize(
        map_texts(texts, extract_features, "lines long, features array<float>")
    )

    selected_hashes, remaining_lines = [], max_lines
    for id_hash, n_lines in sorted(doc_features.groupBy("lot").sum("lines").collect()):
        if n_lines <= remaining_lines:
            selected_hashes.append(id_hash)
            remaining_lines -= n_lines
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        doc_features.filter("lines > 0")
        .join(broadcast(sample_keys), "lot")
        .toArrow()
        .sort_by("lot")
    )
    offsets = lengths_to_offsets(sample["lines"].to_numpy())
    features = pc.list_flatten(sample["features"]).to_numpy()
    features = features.reshape(offsets[-1], -1) if len(features) else features
    return features, offsets, sample["quality"].to_numpy().astype(float)


def _infer_line_labels(
    features: np.ndarray, offsets: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    line_counts = np.diff(offsets)
    weak_labels = np.repeat(doc_labels, line_counts)
    singleton_offsets = np.arange(len(features) + 1)
    design = np.hstack([features, np.ones((len(features), 1))])
    good_probs = marginals(
        design @ fit_chains(design, weak_labels, singleton_offsets)[0],
        0.0,
        singleton_offsets,
    )
    is_worst = good_probs == np.repeat(
        np.minimum.reduceat(good_probs, offsets[:-1]), line_counts
    )
    return np.maximum(weak_labels, ~is_worst & (good_probs >= _GOOD_LINE_THRESHOLD))
