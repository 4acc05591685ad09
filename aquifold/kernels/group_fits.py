"""Per-group k-means with elbow selection of k, stored as a small state that can be serialized between tasks."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from aquifold.kernels.centres import (
    Centres,
    Step,
    advance,
    cluster_block,
    elbow,
    lloyd_outcome,
    lloyd_sums,
    nearest_centre,
)

_NUM_RESTARTS = 4


class GroupFitState(NamedTuple):
    """A group's min-max scaling bounds, its current fit for each k, and the candidate centres to evaluate next."""

    lows: np.ndarray
    highs: np.ndarray
    fits: dict[int, Step]
    trials: Centres

    @classmethod
    def seeded(
        cls,
        ranges: Sequence[np.ndarray],
        sample: np.ndarray,
        weights: np.ndarray,
        k_values: Sequence[int],
        seed: int,
    ) -> GroupFitState:
        """Cluster a sample of distinct, weighted points to convergence. The fit is final if it covers the group."""
        state = cls(*ranges, {}, {})
        order = np.lexsort(sample.T[::-1])
        state.fits.update(
            cluster_block(
                state._scaled(sample[order]),
                weights[order].astype(float),
                k_values,
                _NUM_RESTARTS,
                seed,
            )
        )
        return state

    @classmethod
    def from_bytes(cls, data: bytes) -> GroupFitState:
        """Deserialize a state produced by `to_bytes`."""
        lows, highs, fits, trials = pickle.loads(data)
        return cls(lows, highs, {k: Step(*fit) for k, fit in fits.items()}, trials)

    def to_bytes(self) -> bytes:
        """Serialize the state for storage in a binary column."""
        return pickle.dumps(
            (
                self.lows,
                self.highs,
                {k: tuple(fit) for k, fit in self.fits.items()},
                self.trials,
            )
        )

    def as_start(self) -> GroupFitState:
        """Return a state that uses the sample's cluster means as the initial centres for fitting all rows."""
        return self._replace(
            fits={}, trials={k: fit.means for k, fit in self.fits.items()}
        )

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Compute the rows' partial sums for the next Lloyd iteration, stacked horizontally for all candidates."""
        points = self._scaled(rows)
        prev_centres = {k: fit.centres for k, fit in self.fits.items()}
        return np.hstack(
            [
                lloyd_sums(points, centres, prev_centres.get(k))
                for k, centres in self.trials.items()
            ]
        )

    def advanced(self, sums: np.ndarray, tolerance: float) -> GroupFitState:
        """Return the state after one Lloyd iteration, given the `sums` aggregated over all rows."""
        offsets = np.cumsum([len(centres) for centres in self.trials.values()])
        sums_per_k = np.split(sums.reshape(-1, offsets[-1]), offsets[:-1], axis=1)
        steps = {
            k: lloyd_outcome(centres, k_sums)
            for (k, centres), k_sums in zip(self.trials.items(), sums_per_k)
        }
        return self._replace(trials=advance(self.fits, steps, tolerance))

    def assign(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Select `k` with the elbow method and return it with each row's `cluster_id`."""
        k = elbow(
            {num_clusters: fit.inertia for num_clusters, fit in self.fits.items()}
        )
        labels = nearest_centre(self._scaled(rows), self.fits[k].centres)
        return {
            "k": np.full(len(rows), k, np.int32),
            "cluster_id": labels.astype(np.int32),
        }

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        spans = self.highs.astype(np.longdouble) - self.lows
        scaled = (rows.astype(np.longdouble) - self.lows) / np.where(
            spans > 0, spans, 1
        )
        return np.ascontiguousarray(scaled.T, dtype=np.float64)
