"""Toxicity scoring from confirmed toxic examples and unlabelled text (non-negative PU learning; Kiryo et al. 2017).

Unlabelled text is a mixture of toxic and clean text. There are no labelled clean examples, so the loss on
clean text is estimated as the loss on unlabelled text minus the class prior times the loss on toxic
examples. This estimate is constrained to be non-negative to prevent overfitting.

A text's features are the densities of its words and word stems. Features that are far more frequent in the toxic
examples than in the whole corpus form a lexicon, on which a linear model with non-negative weights is trained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.arrays import parent_indices
from tamiz.llm.tasks import (
    Columns,
    sample_by_hash,
    prepare_documents,
    map_batches,
    map_text_batches,
    make_text_udf,
    text_batch_slices,
    values,
)
from tamiz.llm.texts import TextBatch
from tamiz.models.newton import sigmoid
from tamiz.sources.workspace import ScratchScope

# Lengths, in bytes, of the word prefixes used as stems.
STEM_BYTES = (4, 5, 6, 7)

# A feature's density is log2(1 + _PER_WORDS * occurrences / (word count + _DAMPING_WORDS)).
_PER_WORDS, _DAMPING_WORDS = 200, 100
# Lexicon thresholds: the ratio of example density to corpus density, and the Poisson log-likelihood ratio.
_MIN_ENRICHMENT, _MIN_EVIDENCE = 2.0, 3.0
_STEPS = 400
_RATE = 10.0
_BIAS_RATE = 0.03
_MOMENTUM = 0.9
_SPARSITY = 1e-4


@dataclass(frozen=True)
class TrainingLimits:
    """Upper limits on the data that training holds on a single node. Documents are sampled by a hash of their ids."""

    positives: int = 10_000
    unlabelled: int = 50_000
    candidate_features: int = 1 << 18
    lexicon: int = 4096


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model with one log-odds weight per lexicon feature."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score each full text from 0 to 1. Null and empty texts get the lowest score."""
        return make_text_udf(partial(self._scores, pd.Index(self.lexicon)), "double")(
            text
        )

    def _scores(self, lexicon: pd.Index, texts: pa.Array) -> pa.Array:
        row_idx, feature_idx, densities = _compute_densities(texts, lexicon)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    row_idx, self.weights[feature_idx] * densities, len(texts)
                )
            )
        )


def estimate_prior_lower_bound(
    n_toxic: int, n_reviewed: int, standard_errors: float = 4.0
) -> float:
    """Estimate the toxic fraction of a corpus as the lower bound of a reviewed sample's Wilson interval.

    A slight underestimate does little harm, but each percentage point of overestimate lets the model flag
    about 1% of clean texts without penalty. A pseudocount of 0.5 toxic examples keeps the result above 0.
    """
    n_toxic = n_toxic + 0.5
    n_reviewed = n_reviewed + 1
    z = standard_errors
    return float(
        (
            n_toxic
            + z**2 / 2
            - z * np.sqrt(n_toxic * (1 - n_toxic / n_reviewed) + z**2 / 4)
        )
        / (n_reviewed + z**2)
    )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a model with the `doc_id`s in `confirmed` as positives; `prior` is the toxic fraction of all documents.

    Corpus densities are computed over all documents, while the classifier is fitted on samples capped by
    `limits`. Positives are deduplicated by text, and null or unknown ids are ignored. If no positives
    share a feature, the model scores every text with the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    docs, spark, id_hash = (
        prepare_documents(docs),
        docs.sparkSession,
        F.xxhash64("doc_id"),
    )
    prior_only_model = ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior)))
    )
    with ScratchScope(spark) as scratch:
        matched_ids = confirmed.select("doc_id").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        positives = docs.join(
            F.broadcast(
                sample_by_hash(matched_ids.distinct(), limits.positives, id_hash)
            ),
            "doc_id",
            "left_semi",
        )
        positives = scratch.table(
            positives.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        )
        feature_stats = map_text_batches(
            positives, _emit_feature_densities, "feature long, density double"
        ).groupBy("feature")
        feature_stats = feature_stats.agg(
            F.count("*").alias("texts"), F.sum("density").alias("mass")
        ).where("texts > 1")
        candidates = (
            feature_stats.orderBy(F.desc("texts"), "feature")
            .limit(limits.candidate_features)
            .toArrow()
        )
        if not candidates.num_rows:
            return prior_only_model
        features = candidates["feature"].to_numpy()
        observed = candidates["mass"].to_numpy()
        n_positives = positives.count()
        expected = _sum_corpus_densities(docs, features) * n_positives / docs.count()
        llr = np.round(observed * np.log(observed / expected) - observed + expected, 6)
        enriched = np.flatnonzero(
            (observed >= _MIN_ENRICHMENT * expected) & (llr >= _MIN_EVIDENCE)
        )
        selected = enriched[np.argsort(-llr[enriched], kind="stable")[: limits.lexicon]]
        if not len(selected):
            return prior_only_model

        sampled_ids = scratch.table(
            sample_by_hash(docs.select("doc_id"), limits.unlabelled, id_hash)
        )
        unlabelled = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        # Scaling by the log-likelihood ratio makes the sparsity penalty favour features shared by many positives.
        lexicon = features[selected]
        scale = np.sqrt(llr[selected] / llr[selected].max())
        positive_sample = _SparseSample.collect(positives, n_positives, lexicon, scale)
        unlabelled_sample = _SparseSample.collect(
            unlabelled, sampled_ids.distinct().count(), lexicon, scale
        )
    weights, bias = _minimise_risk(
        positive_sample, unlabelled_sample, prior, len(lexicon)
    )
    return ToxicityModel(lexicon[weights > 0], (weights * scale)[weights > 0], bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.where(model.score() < threshold)


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every word and stem occurrence, the row index of each occurrence, and the word count of each text."""
    texts = TextBatch.of(column).lowered()
    words = texts.terms()
    prefixes = texts.limbs()[words.starts]
    row_idx = parent_indices(words.counts)
    features = [texts.hashes(words.starts, words.ends)]
    feature_rows = [row_idx]
    for length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= length)
        features.append(prefixes[long_words] & np.uint64((1 << 8 * length) - 1))
        feature_rows.append(row_idx[long_words])
    return (
        np.concatenate(features).view(np.int64),
        np.concatenate(feature_rows),
        words.counts,
    )


def _compute_densities(
    column: pa.Array, lexicon: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-feature density matrix in COO format: row indices, column indices and values."""
    features, row_idx, word_counts = _extract_features(column)
    feature_idx = lexicon.get_indexer(features)
    cells, counts = np.unique(
        (row_idx << 32 | feature_idx)[feature_idx >= 0], return_counts=True
    )
    return (
        cells >> 32,
        cells & 0xFFFFFFFF,
        np.log2(1 + _PER_WORDS * counts / (word_counts[cells >> 32] + _DAMPING_WORDS)),
    )


def _emit_feature_densities(batch: pa.RecordBatch) -> Iterator[Columns]:
    features = pd.Index(_extract_features(batch["text"])[0]).unique()
    _, feature_idx, densities = _compute_densities(batch["text"], features)
    yield {"feature": features.to_numpy()[feature_idx], "density": densities}


def _sum_corpus_densities(docs: DataFrame, features: np.ndarray) -> np.ndarray:
    """Sum each feature's density over all documents."""
    features_bc = docs.sparkSession.sparkContext.broadcast(features)
    partial_sums = map_batches(
        docs.select("text"),
        partial(_sum_partition_densities, features_bc),
        "entry long, mass double",
    )
    sums = partial_sums.groupBy("entry").sum("mass").toArrow()
    features_bc.destroy()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(features))


def _sum_partition_densities(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    features = pd.Index(shared.value)
    density_sums = np.zeros(len(shared.value))
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            _, feature_idx, densities = _compute_densities(
                batch["text"][row_slice], features
            )
            np.add.at(density_sums, feature_idx, densities)
    yield {
        "entry": np.flatnonzero(density_sums),
        "mass": density_sums[density_sums > 0],
    }


@dataclass(frozen=True)
class _SparseSample:
    """The sparse feature matrix of `size` documents, in COO format."""

    size: int
    rows: np.ndarray
    entries: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(
        cls, docs: DataFrame, size: int, lexicon: np.ndarray, scale: np.ndarray
    ) -> _SparseSample:
        cells = map_text_batches(
            docs,
            partial(_emit_lexicon_densities, pd.Index(lexicon)),
            "doc_id long, entry int, density float",
        )
        cells = cells.groupBy("doc_id", "entry").max("density").toArrow()
        doc_ids, feature_idx, densities = (
            column.to_numpy() for column in cells.columns
        )
        order = np.lexsort((feature_idx, doc_ids))
        row_idx = np.unique(doc_ids[order], return_inverse=True)[1]
        return cls(
            size, row_idx, feature_idx[order], (densities * scale[feature_idx])[order]
        )

    def margins(self, params: np.ndarray) -> np.ndarray:
        return params[-1] + np.bincount(
            self.rows, params[self.entries] * self.values, self.size
        )

    def gradient(self, margin_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the gradient of the mean loss, given its derivative at each document's margin. The bias is last."""
        return (
            np.append(
                np.bincount(
                    self.entries, margin_grads[self.rows] * self.values, n_features
                ),
                margin_grads.sum(),
            )
            / self.size
        )


def _emit_lexicon_densities(
    lexicon: pd.Index, batch: pa.RecordBatch
) -> Iterator[Columns]:
    row_idx, feature_idx, densities = _compute_densities(batch["text"], lexicon)
    yield {
        "doc_id": values(batch, "doc_id")[row_idx],
        "entry": feature_idx,
        "density": densities.astype(np.float32),
    }


def _minimise_risk(
    positives: _SparseSample, unlabelled: _SparseSample, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk, divided by the prior, with projected gradient descent.

    False negatives incur the logistic loss, and false positives the bounded sigmoid loss.
    While the estimated risk on clean text is negative, each step performs gradient ascent on it instead.
    """
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    velocity = np.zeros(n_features + 1)
    learning_rates = np.append(np.full(n_features, _RATE), _BIAS_RATE)
    penalty = np.append(np.full(n_features, _SPARSITY), 0)
    for step in range(_STEPS):
        positive_probs = sigmoid(positives.margins(params))
        unlabelled_probs = sigmoid(unlabelled.margins(params))
        clean_risk = unlabelled_probs.mean() / prior - positive_probs.mean()
        clean_grad = (
            unlabelled.gradient(unlabelled_probs * (1 - unlabelled_probs), n_features)
            / prior
        )
        clean_grad -= positives.gradient(
            positive_probs * (1 - positive_probs), n_features
        )
        grad = (
            positives.gradient(positive_probs - 1, n_features) + clean_grad
            if clean_risk >= 0
            else -clean_grad
        )
        velocity = _MOMENTUM * velocity + grad + penalty
        params -= learning_rates * velocity * (1 - step / _STEPS)
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
