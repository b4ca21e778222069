"""The cube method of balanced sampling (Deville and Tillé 2004), applied to one block of units within a task.

The sample is balanced on two totals: the number of units and the sum of their sizes.
"""

import numpy as np

# The flight phase stops at this many undecided units; the landing phase compares all 2 ** LANDING_UNITS roundings.
LANDING_UNITS = 12
_EPSILON = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` remain fractional.

    Both totals and every expected value are preserved. Any three units have a direction that changes neither
    total: the null space of their two constraints. Each triple takes a zero-mean random step forwards or
    backwards along it, until one of its probabilities reaches a bound.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _EPSILON, updated.round(), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the inclusion probabilities that are still fractional after the flight phase.

    Among the roundings with a unit count error below two, select the one closest to the expected total size.
    The size error is at most half of the largest size.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probs[undecided]
    count_error = np.abs(errors.sum(axis=1))
    size_error = np.abs(errors @ sizes[undecided])
    best = np.lexsort(
        (np.abs(errors).sum(axis=1), size_error.round(6), count_error > 2 - 1e-6)
    )[0]
    rounded = probs.copy()
    rounded[undecided] = roundings[best]
    return rounded
