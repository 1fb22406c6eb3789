"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), applied within one task.

Inclusion probabilities follow a random walk towards 0 or 1. Every step has zero mean, which
preserves each unit's inclusion probability, and lies in the null space of two balancing constraints,
which preserves the expected unit count and total size. Units must be sorted by descending size.
``probs`` is modified in place.
"""

from __future__ import annotations

from itertools import product

import numpy as np

_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-11
# Number of units the flight phase decides one at a time; each costs a full pass over the units.
_NUM_LARGEST_UNITS = 64


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> None:
    """Drive inclusion probabilities to 0 or 1 for all but ``leave`` units.

    The largest units are decided first, while the others can still compensate for them. The rest
    are updated in vectorized batches of similarly sized triples.
    """
    _decide_largest_units(
        probs,
        sizes,
        rng,
        max(leave, len(_undecided_indices(probs)) - _NUM_LARGEST_UNITS),
    )
    while len(undecided := _undecided_indices(probs)) > max(leave, _NUM_CONSTRAINTS):
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - leave)
        ].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = 1, -1, 0
        probs[triples] = _take_random_step(probs[triples], directions, rng)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Drive the few remaining inclusion probabilities to 0 or 1.

    The flight phase continues in descending size order, so the last two units tend to be small. No
    balanced step exists for those, so they are rounded to minimize the error in total size, with
    ties broken by the error in unit count.
    """
    _decide_largest_units(probs, sizes, rng, _NUM_CONSTRAINTS)
    undecided = _undecided_indices(probs)

    def compute_imbalance(assignment: tuple[int, ...]) -> tuple[float, float]:
        delta = assignment - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    probs[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _decide_largest_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> None:
    while len(undecided := _undecided_indices(probs)) > max(leave, _NUM_CONSTRAINTS):
        direction = _balanced_direction(probs[undecided], sizes[undecided])
        probs[undecided] = _take_random_step(
            probs[None, undecided], direction[None], rng
        )[0]


def _balanced_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a balanced direction in which the other units offset the first, weighted by ``p * (1 - p)``."""
    if sizes[1] == sizes[-1]:
        return np.pad([0.0, 1.0, -1.0], (0, len(sizes) - 3))
    weights = probs[1:] * (1 - probs[1:])
    weights /= weights.sum()
    centred = sizes - weights @ sizes[1:]
    return np.append(
        1, -weights * (1 + centred[1:] * centred[0] / (weights @ centred[1:] ** 2))
    )


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a zero-mean step along or against each row's direction until one probability hits 0 or 1."""

    def compute_max_step(direction: np.ndarray) -> np.ndarray:
        slack = np.where(direction > 0, 1 - probs, probs)
        return np.divide(
            slack, abs(direction), out=np.full_like(slack, np.inf), where=direction != 0
        ).min(axis=1)

    max_forward = compute_max_step(directions)
    max_backward = compute_max_step(-directions)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    new_probs = probs + steps[:, None] * directions
    return np.where(
        abs(new_probs - new_probs.round()) < _ROUNDING_TOLERANCE,
        new_probs.round(),
        new_probs,
    )
