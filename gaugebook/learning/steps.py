"""Breakpoint detection for one series, by stepwise regression on its monthly differences from its neighbours."""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_NEIGHBOURS = 2
MIN_SEGMENT_MONTHS = 6
MIN_MONTHS_APART = 3

# Breakpoints can mask each other, so forward selection uses this fraction of the final strength threshold.
ENTRY_SHARE = 0.6

# Converts the mean of the smallest 75% of absolute first differences to a standard deviation.
NOISE_TO_STDDEV = 1.373

# Lower bound on the noise estimate, since thermometers have a resolution of 0.1 degrees.
NOISE_FLOOR = 0.05


def detect_breakpoints(
    pairs: Sequence[Mapping], min_strength: float, min_shift: float
) -> list[tuple[int, float, float]]:
    """Jointly fit the breakpoints that most neighbours support, and return each one's month, shift and strength.

    Each pair has ``months``, their ``differences``, and the neighbour's breakpoint months in ``own_jumps``.
    """
    model, selected = _PairwiseRegressions(pairs), []
    while (strengths := model.given(selected)[1]).max() >= ENTRY_SHARE * min_strength:
        selected.append(int(strengths.argmax()))
        # Re-estimate the months of previously selected breakpoints, as the new one may change their best fit.
        for _ in range(len(selected) - 1):
            selected = [*selected[1:], int(model.given(selected[1:])[1].argmax())]

    while True:
        fits = {
            idx: model.given([other for other in selected if other != idx])[:, idx]
            for idx in selected
        }
        weak = [
            idx
            for idx, (shift, strength) in fits.items()
            if strength < min_strength or abs(shift) < min_shift
        ]
        if not weak:
            return [
                (int(model.months[idx]), *fits[idx].tolist()) for idx in sorted(fits)
            ]
        selected.remove(min(weak, key=lambda idx: fits[idx][1]))


class _PairwiseRegressions:
    """Least-squares fits for each pair, controlling for the annual cycle and the neighbour's own breakpoints."""

    def __init__(self, pairs: Sequence[Mapping]) -> None:
        self.months = np.unique(np.concatenate([pair["months"] for pair in pairs]))
        self._products, self._excess, self._noise, self._sees = map(
            np.array, zip(*map(self._equations, pairs))
        )

    def given(self, selected: list[int]) -> np.ndarray:
        """For an added breakpoint in each month, return the median shift and the t-value that most neighbours reach."""
        cross_products = self._products[:, :, selected]
        projection = cross_products @ np.linalg.inv(
            cross_products[:, selected] + 1e-9 * np.eye(len(selected))
        )
        information = self._products.diagonal(axis1=1, axis2=2) - (
            projection * cross_products
        ).sum(axis=2)
        partial_xty = self._excess - (projection * self._excess[:, None, selected]).sum(
            axis=2
        )
        information = np.where(self._sees & (information > 1e-3), information, np.nan)

        neighbour_counts = np.isfinite(information).sum(axis=0)
        median_indices = np.array(
            [np.maximum(neighbour_counts - 1, 0) // 2, neighbour_counts // 2]
        )
        shifts = np.take_along_axis(
            np.sort(partial_xty / information, axis=0), median_indices, axis=0
        ).mean(axis=0)
        t_values = np.sort(
            partial_xty / np.sqrt(information) / self._noise[:, None], axis=0
        )
        lower, upper = np.take_along_axis(t_values, median_indices, axis=0)
        has_min_gap = (
            np.abs(self.months[:, None] - self.months[selected]) >= MIN_MONTHS_APART
        ).all(axis=1)
        return np.where(
            has_min_gap & (neighbour_counts >= MIN_NEIGHBOURS),
            [shifts, np.maximum(lower, -upper)],
            0,
        )

    def _equations(
        self, pair: Mapping
    ) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        pair_months = np.array(pair["months"])[:, None]
        steps = pair_months >= self.months
        angle = pair_months * np.pi / 6
        controls = np.hstack(
            [
                np.ones_like(angle),
                np.sin(angle),
                np.cos(angle),
                pair_months >= np.array(pair["own_jumps"] or []),
            ]
        )
        residuals = np.column_stack([pair["differences"], steps])
        residuals -= controls @ np.linalg.lstsq(controls, residuals)[0]
        trimmed_diffs = np.sort(np.abs(np.diff(residuals[:, 0])))[
            : 3 * len(pair_months) // 4
        ]
        noise = max(
            NOISE_TO_STDDEV * trimmed_diffs.sum() / max(len(trimmed_diffs), 1),
            NOISE_FLOOR,
        )
        is_testable = (
            np.minimum(steps.sum(axis=0), (~steps).sum(axis=0)) >= MIN_SEGMENT_MONTHS
        )
        return (
            residuals[:, 1:].T @ residuals[:, 1:],
            residuals[:, 1:].T @ residuals[:, 0],
            noise,
            is_testable,
        )
