"""Toxicity scoring on deobfuscated text.

A text's terms are its distinct words and their stems. A term indicates toxicity if it is more
frequent in toxic examples than in clean ones. The score uses the three strongest such terms and
the total term count, so an insult isn't diluted by a long surrounding text.
"""

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.text import ColumnOrName
from pricetrail.llm.batches import (
    to_bytes_and_offsets,
    pack_ids,
    cache_per_worker,
    sliced_udf,
    text_or_empty,
)
from pricetrail.llm.characters import count_ngrams
from pricetrail.llm.chunks import ChunkCache
from pricetrail.llm.deobfuscation import Deobfuscator
from pricetrail.llm.sampling import bounded_sample
from pricetrail.sources.workspace import materialize

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_STEM_LENGTH = 5
_TERM_SLOTS = 2**24
_NUM_TOP_TERMS = 3
_MIN_TOXIC_COUNT = 2
_PRIOR_WEIGHT = 8
# L2 penalties for the top terms, the log term count and the intercept.
_RIDGE_PENALTIES = np.array([0.3] * _NUM_TOP_TERMS + [10.0, 0.01])
_NEWTON_STEPS = 30


class TermStats(NamedTuple):
    """Sorted term hashes, their toxic and clean document frequencies, and the toxic class prior."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `train_toxicity`. Hashing bounds its size regardless of the corpus."""

    ngram_counts: np.ndarray
    cues: TermStats
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the character model on all (doc_id, text) rows and the classifier on (doc_id, toxic).

    At most `max_examples` labels are sampled. Null ids and labels are skipped, and texts are
    deduplicated within each label. Without toxic examples, every score is low.
    """
    ngram_counts = count_ngrams(docs)
    examples = materialize(
        _build_training_examples(docs, labels, ngram_counts, max_examples)
    )
    term_stats = _compute_term_stats(examples)
    get_term_stats = cache_per_worker(docs.sparkSession, TermStats, *term_stats)
    return_type = pa.list_(pa.float64())

    # Exclude each example from the term counts, or its own rare words would leak its label.
    def build_leave_one_out_features(terms: pa.Array, is_toxic: pa.Array) -> pa.Array:
        rows = zip(terms.to_numpy(zero_copy_only=False), is_toxic.to_pylist())
        return pa.array(
            [_build_feature_vector(get_term_stats(), *row) for row in rows], return_type
        )

    features_col = F.arrow_udf(build_leave_one_out_features, "array<double>")(
        "terms", "toxic"
    )
    table = (
        examples.select("toxic", features_col.alias("evidence"))
        .toArrow()
        .combine_chunks()
    )
    features = np.array(table["evidence"].to_pylist()).reshape(
        -1, len(_RIDGE_PENALTIES)
    )
    return ToxicityModel(
        ngram_counts, term_stats, _fit_weights(features, table["toxic"].to_numpy())
    )


def toxicity_score(
    spark: SparkSession, text: ColumnOrName, model: ToxicityModel
) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""
    get_extractor = cache_per_worker(spark, _TermExtractor, model.ngram_counts)
    get_term_stats = cache_per_worker(spark, TermStats, *model.cues)
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        features = [
            _build_feature_vector(get_term_stats(), terms)
            for terms in get_extractor().terms(texts)
        ]
        return pa.array(_logistic(np.reshape(features, (-1, len(weights))) @ weights))

    return sliced_udf(score_batch, pa.float64())(text_or_empty(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold` unchanged, with no shuffle or deduplication."""
    return docs.filter(toxicity_score(docs.sparkSession, "text", model) < threshold)


class _TermExtractor:
    """Deobfuscates texts and extracts their distinct term hashes."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self._restorer = deobfuscator = Deobfuscator(ngram_counts)

        def hash_terms(chunk: str) -> list[int]:
            words = _WORD_PATTERN.findall(deobfuscator.restore_chunk(chunk).lower())
            stems = [
                f"{word[:_STEM_LENGTH]}-" for word in words if len(word) > _STEM_LENGTH
            ]
            return [crc32(term.encode()) % _TERM_SLOTS for term in words + stems]

        # Avoid a reference cycle between the cache and self, so both are freed when the job ends.
        self._memo = ChunkCache(
            lambda chunks: pack_ids([hash_terms(chunk) for chunk in chunks])
        )

    def terms(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = to_bytes_and_offsets(
            self._memo.of_texts(self._restorer.close_gaps(texts))
        )
        sorted_terms = (
            np.sort(data[start:stop].view("<i4")) for start, stop in pairwise(offsets)
        )
        return [terms[np.diff(terms, prepend=-1) > 0] for terms in sorted_terms]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, ngram_counts: np.ndarray, max_examples: int
) -> DataFrame:
    """Return (toxic, terms) for sampled labelled texts. `max_examples` caps the broadcast size."""
    get_extractor = cache_per_worker(docs.sparkSession, _TermExtractor, ngram_counts)
    return_type = pa.list_(pa.int32())
    terms_udf = sliced_udf(
        lambda texts: pa.array(get_extractor().terms(texts), return_type), return_type
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(bounded_sample(valid_labels, max_examples)), "doc_id")
        .select("toxic", "text")
        .distinct()
        .select("toxic", terms_udf("text").alias("terms"))
    )


def _compute_term_stats(examples: DataFrame) -> TermStats:
    toxic_share = examples.selectExpr(
        "double(count_if(toxic) + 1) / (count(*) + 2)"
    ).first()[0]
    term_counts = (
        examples.selectExpr("toxic AS is_toxic", "explode(terms) AS term")
        .groupBy("term")
        .agg(
            F.expr("count_if(is_toxic) AS toxic"),
            F.expr("count_if(NOT is_toxic) AS clean"),
        )
        .filter(F.col("toxic") >= _MIN_TOXIC_COUNT)
        .filter(F.col("toxic") / toxic_share > (F.col("clean") - 1) / (1 - toxic_share))
        .toArrow()
        .sort_by("term")
    )
    # A sentinel larger than any term hash keeps searchsorted indices in bounds.
    sentinels = {"term": _TERM_SLOTS, "toxic": 0, "clean": 0}
    columns = (
        np.append(term_counts[name].to_numpy(), value).astype(np.int32)
        for name, value in sentinels.items()
    )
    return TermStats(*columns, toxic_share)


def _build_feature_vector(
    stats: TermStats, terms: np.ndarray, held_out_label: bool | None = None
) -> list[float]:
    """Return the top terms' log odds ratios, the log term count, and 1 for the intercept."""
    indices = np.searchsorted(stats.terms, terms)
    matched = indices[stats.terms[indices] == terms]
    n_toxic = stats.toxic[matched] - (held_out_label is True)
    n_clean = stats.clean[matched] - (held_out_label is False)
    ratios = (n_toxic / stats.toxic_share + _PRIOR_WEIGHT) / (
        n_clean / (1 - stats.toxic_share) + _PRIOR_WEIGHT
    )
    sorted_ratios = np.sort(
        np.append(ratios[n_toxic >= _MIN_TOXIC_COUNT], np.ones(_NUM_TOP_TERMS))
    )
    return [
        *np.log(sorted_ratios[: -_NUM_TOP_TERMS - 1 : -1]),
        np.log1p(len(terms)),
        1.0,
    ]


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method.

    A toxic term must not lower the score, so top-term features with negative weights are dropped
    one at a time and the model is refitted.
    """
    # Add a clean, intercept-only example so that texts with no toxic terms don't default to toxic.
    features = np.vstack([features, np.eye(len(_RIDGE_PENALTIES))[-1]])
    labels = np.append(labels, False).astype(float)
    while True:
        weights = np.zeros(len(_RIDGE_PENALTIES))
        for _ in range(_NEWTON_STEPS):
            probs = _logistic(features @ weights)
            hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(
                _RIDGE_PENALTIES
            )
            weights += np.linalg.solve(
                hessian, features.T @ (labels - probs) - _RIDGE_PENALTIES * weights
            )
        if weights[:_NUM_TOP_TERMS].min() >= 0:
            return weights
        features[:, weights[:_NUM_TOP_TERMS].argmin()] = 0


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
