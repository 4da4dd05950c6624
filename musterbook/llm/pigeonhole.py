"""Plan which buckets a 64-bit fingerprint must probe to find all matches within a Hamming distance.

Uses the general pigeonhole principle (Qin et al., 2018): partition the bits into m parts and assign each a threshold
of at least -1, with the thresholds summing to ``distance - m + 1``. Any two fingerprints within ``distance`` are then
within the threshold on at least one part. Each fingerprint can therefore choose its own thresholds, using -1 to skip
a part where it would probe a hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Each part is split into groups of at most this many bits, with one histogram per group.
GROUP_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 30


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def partition_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, parts: int
) -> list[list[int]]:
    """Partition the bits into roughly equal parts, greedily adding the bit most correlated with the current part.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits i and j set. Grouping correlated bits confines hot
    buckets to a few parts, which the affected fingerprints can then skip.
    """
    joint_probs = cooccurrence / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, bit_parts = list(range(BITS)), []
    for remaining in range(parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining):
            part.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        bit_parts.append(part)
    return bit_parts


def group_histograms(
    parts: Sequence[list[int]], fingerprints: np.ndarray
) -> np.ndarray:
    """Compute a histogram of fingerprint values for each bit group of each part."""
    bits = bit_matrix(fingerprints)
    values = (
        _bits_to_int(bits, group) for part in parts for group in _split_bit_groups(part)
    )
    return np.array([np.bincount(value, minlength=1 << GROUP_BITS) for value in values])


def optimize_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each part and fingerprint using dynamic programming.

    Costs are indexed as ``costs[part, threshold + 1, fingerprint]``. Across parts, ``threshold + 1`` must sum to
    ``distance + 1``, which is the last index of the second axis.
    """
    num_parts, num_budgets, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((num_parts, num_fingerprints), np.int64)
    allocation[0] = num_budgets - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_fingerprints)]
        allocation[0] -= allocation[part]
    return allocation - 1


class ProbePlan:
    """The bit partitioning and statistics used to choose thresholds. Its size is independent of the row count."""

    def __init__(
        self, parts: Sequence[list[int]], histograms: np.ndarray, distance: int
    ):
        self.parts, self.distance = parts, distance
        self._count = max(int(histograms[0].sum()), 1)
        values = np.arange(1 << GROUP_BITS)
        hamming = np.bitwise_count(values[:, None] ^ values)
        # Indexed by (group, distance, value): the fraction of fingerprints at exactly that distance from the value.
        self._shares = np.stack(
            [
                histograms / self._count @ (hamming == radius)
                for radius in range(distance + 1)
            ],
            axis=1,
        )

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return the thresholds with the lowest estimated cost, assuming a part's bit groups are independent."""
        group_pmfs = iter(self._shares)
        radii = range(self.distance + 1)
        costs = []
        for part in self.parts:
            pmf, *other_pmfs = (
                next(group_pmfs)[:, _bits_to_int(bits, group)]
                for group in _split_bit_groups(part)
            )
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [
                        (pmf[radius::-1] * other_pmf[: radius + 1]).sum(axis=0)
                        for radius in radii
                    ]
                )
            radius_costs = self._count * pmf + PROBE_COST * np.array(
                [[comb(len(part), radius)] for radius in radii]
            )
            costs.append(np.vstack([np.zeros(len(bits)), radius_costs.cumsum(axis=0)]))
        return optimize_thresholds(np.array(costs))

    def buckets(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield row indices, their bucket keys, and a flag that is True for probes and False for index entries."""
        bits = bit_matrix(fingerprints)
        for part_idx, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(bits))
        ):
            bucket_keys = _bits_to_int(bits, part) | part_idx << 32
            yield np.arange(len(bucket_keys)), bucket_keys, False
            for radius in range(thresholds.max() + 1):
                flip_masks = np.array(
                    [
                        sum(1 << bit for bit in positions)
                        for positions in combinations(range(len(part)), radius)
                    ]
                )
                rows = np.flatnonzero(thresholds >= radius)
                for chunk in np.array_split(
                    rows, 1 + len(rows) * len(flip_masks) // 200_000
                ):
                    yield np.repeat(chunk, len(flip_masks)), (
                        bucket_keys[chunk, None] ^ flip_masks
                    ).ravel(), True


def _split_bit_groups(part: list[int]) -> list[list[int]]:
    return [
        part[start : start + GROUP_BITS] for start in range(0, len(part), GROUP_BITS)
    ]


def _bits_to_int(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))
