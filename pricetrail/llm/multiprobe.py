"""A multi-probe locality-sensitive hashing (LSH) index over one size-bounded shard of vectors.

Follows Lv et al., "Multi-Probe LSH", 2007, using the hashes floor((a.x + b) / w) with Gaussian a
from Datar et al., 2004. An extra dimension gives all vectors the same norm, which reduces maximum
inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
"""

import math
from dataclasses import dataclass

import numpy as np

_NORMAL_POINTS = np.linspace(-6, 6, 1201)
_NORMAL_CDF = np.array(
    [math.erfc(-point / math.sqrt(2)) / 2 for point in _NORMAL_POINTS]
)

_WIDTH_SAMPLE_SIZE = 32
_BUCKET_WIDTH_FACTOR = 4
_HASHES_PER_TABLE = (4, 16)
_INITIAL_FRACTION = 1 / 8
_EPSILON = 1e-12


@dataclass(frozen=True)
class ProbeConfig:
    """LSH settings. `success` is the target recall for a vector as close as the last result.

    Closer vectors have higher recall. If `probes` probes per table can't reach the target, the
    search falls back to scanning the rest of the shard.
    """

    success: float = 0.9
    tables: int = 32
    probes: int = 256
    seed: int = 0


class ShardIndex:
    """The LSH tables for one shard. The bucket width is fitted on a sample of 32 vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, config: ProbeConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._wanted_hits = -math.log1p(-config.success)
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = (
            np.column_stack([vectors, np.sqrt(self._scale**2 - norms**2)]) / self._scale
        )

        rng = np.random.default_rng(config.seed)
        cosines = np.sort(rng.choice(augmented, _WIDTH_SAMPLE_SIZE) @ augmented.T)
        self._usual_cosine = np.median(cosines[:, -min(k + 1, len(ids))])
        self._width = _BUCKET_WIDTH_FACTOR * math.sqrt(
            max(2 - 2 * self._usual_cosine, 1e-6)
        )

        n_hashes = int(np.clip(len(ids).bit_length() - 1, *_HASHES_PER_TABLE))
        self._directions = rng.standard_normal(
            (config.tables, n_hashes, augmented.shape[1])
        )
        # Place a slot boundary at the centroid so that every hash splits the data.
        self._centres = self._directions @ augmented.mean(axis=0)
        self._slot_keys = rng.integers(1, 2**40, (config.tables, n_hashes))
        self._table_keys = rng.integers(1, 2**60, config.tables)
        self._perturbations = _top_perturbations(n_hashes, config.probes)

        keys = np.concatenate(
            [self._buckets(augmented, table) for table in range(config.tables)]
        )
        order = np.argsort(keys)
        self._members = (order % len(ids)).astype(np.int32)
        self._bucket_keys, starts = np.unique(keys[order], return_index=True)
        self._bucket_bounds = np.append(starts, len(keys))

    def _buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        slots = np.floor(
            (vectors @ self._directions[table].T - self._centres[table]) / self._width
        )
        return slots.astype(np.int64) @ self._slot_keys[table] + self._table_keys[table]

    def search(
        self, query: np.ndarray, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the approximate top-k ids and scores (best first) and the number scored."""
        norm = np.linalg.norm(query)
        projections = self._directions[:, :, :-1] @ (query / norm)
        unscored = self._ids != exclude_id
        visited = np.zeros(len(projections) * len(self._perturbations), bool)
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        cosine = self._usual_cosine

        # A small first pass estimates the neighbour distance, and so the number of probes needed.
        fraction = _INITIAL_FRACTION
        while unscored.any():
            keys, hit_probs = self._probes(projections, assumed_cosine := cosine)
            hits_needed = fraction * self._wanted_hits - hit_probs[visited].sum()
            hit_probs[visited] = 0
            order = np.argsort(-hit_probs)
            cumulative_hits = np.cumulative_sum(hit_probs[order], include_initial=True)
            probed = order[: np.searchsorted(cumulative_hits, hits_needed)]
            visited[probed] = True
            to_score = unscored & self._in_buckets(keys[probed])
            if cumulative_hits[-1] < hits_needed or (
                fraction == 1 and len(rows) + to_score.sum() < self._k
            ):
                to_score = unscored
            unscored = unscored & ~to_score
            rows = np.append(rows, np.flatnonzero(to_score))
            scores = np.append(
                scores, self._vectors.take(rows[len(scores) :], axis=0) @ query
            )
            if len(rows) >= self._k:
                cosine = np.partition(scores, -self._k)[-self._k] / (norm * self._scale)
            if fraction == 1 and cosine >= assumed_cosine:
                break
            fraction = 1

        # Rescore by summing in component order so that equal vectors get exactly equal scores.
        top_rows = rows[
            (scores / (norm * self._scale) >= cosine - _EPSILON) | (len(rows) < self._k)
        ]
        exact_scores = np.cumsum(self._vectors[top_rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((self._ids[top_rows], -exact_scores))[: self._k]
        return self._ids[top_rows[top_k]], exact_scores[top_k], len(rows)

    def _probes(
        self, projections: np.ndarray, cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all tables' perturbed bucket keys and the probability each holds a neighbour.

        Given a query projection f, the projection of a vector at this cosine is normal with mean
        cosine * f. A perturbation moves some hashes across the slot boundary nearest that mean.
        """
        means = (cosine * projections - self._centres) / self._width
        stddev = math.sqrt(max(1 - cosine**2, _EPSILON)) / self._width
        slots, offsets = np.divmod(means, 1)
        margins = np.minimum(offsets, 1 - offsets)
        cdf_far, cdf_near, cdf_next = (
            np.interp(boundary / stddev, _NORMAL_POINTS, _NORMAL_CDF)
            for boundary in (margins - 1, margins, margins + 1)
        )
        logp_same = np.log(cdf_near - cdf_far + _EPSILON)
        logp_next = np.log(cdf_next - cdf_near + _EPSILON)
        ranking = np.argsort(margins, axis=1)

        def sum_perturbed(per_hash: np.ndarray) -> np.ndarray:
            return np.take_along_axis(per_hash, ranking, axis=1) @ self._perturbations.T

        base_keys = (slots.astype(np.int64) * self._slot_keys).sum(
            axis=1
        ) + self._table_keys
        deltas = sum_perturbed(
            np.where(offsets < 0.5, -1.0, 1.0) * self._slot_keys
        ).astype(np.int64)
        hit_probs = np.exp(
            logp_same.sum(axis=1, keepdims=True) + sum_perturbed(logp_next - logp_same)
        )
        return (base_keys[:, None] + deltas).ravel(), hit_probs.ravel()

    def _in_buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of rows in any of the buckets, deduplicating candidates across tables."""
        keys = np.sort(keys)
        indices = np.searchsorted(self._bucket_keys, keys).clip(
            max=len(self._bucket_keys) - 1
        )
        matched_buckets = indices[self._bucket_keys[indices] == keys]
        stops = self._bucket_bounds[matched_buckets + 1]
        sizes = stops - self._bucket_bounds[matched_buckets]
        entries = np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        found = np.zeros(len(self._ids), bool)
        found[self._members[entries]] = True
        return found


def _top_perturbations(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return the lowest-cost hash subsets as 0/1 rows, with hashes ranked by boundary distance."""
    subsets = (np.arange(2**n_hashes)[:, None] >> np.arange(n_hashes)) & 1
    expected_cost = subsets @ np.arange(1, n_hashes + 1) ** 1.5
    return subsets[np.argsort(expected_cost, kind="stable")[:n_probes]].astype(float)
