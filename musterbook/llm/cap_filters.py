"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. Similar vectors
tend to pass the same filters. Each code applies a random rotation, splits the space into blocks and has a random
codebook per block; its directions are all combinations of one codeword per block. This yields millions of filters, and
list decoding finds the few that a vector passes without evaluating the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np

from musterbook.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Expected number of filters a vector passes per code.
PASSES = 4
MAX_WORDS = 4096
# Lower-dimensional vectors are embedded in this many dimensions, where a small cap still spans a wide angle.
MIN_DIMENSIONS = 64


@dataclass(frozen=True)
class CodeShape:
    """Parameters for ``codes`` independent product codes, each with ``blocks`` codebooks of ``words`` codewords."""

    blocks: int
    words: int
    codes: int
    seed: int

    @classmethod
    def fitting(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> CodeShape:
        """Choose enough filters to make random collisions rare, and enough codes to reach ``recall``.

        The rotation makes the collision probability depend only on the angle, so it is estimated from random pairs
        whose cosine similarity equals the threshold. More similar pairs collide more often.
        """
        num_filters = max(1 << 16, 16 * PASSES * num_vectors)
        num_blocks = max(2, ceil(log(num_filters) / log(MAX_WORDS)))
        shape = cls(num_blocks, ceil(num_filters ** (1 / num_blocks)), 1, seed)
        anchors, orthogonal = normalize_rows(
            np.random.default_rng(seed).normal(
                size=(2, 1000, max(dimensions, MIN_DIMENSIONS))
            )
        )
        orthogonal = normalize_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + (1 - threshold**2) ** 0.5 * orthogonal
        code = ProductCodes(shape, anchors.shape[1])
        collisions = set(zip(*code.decode(anchors))) & set(zip(*code.decode(neighbors)))
        collision_prob = np.clip(
            len({row for row, _ in collisions}) / len(anchors), 0.01, 0.9
        )
        return replace(shape, codes=ceil(log(1 - recall) / log(1 - collision_prob)))


class ProductCodes:
    """Product codes for a given shape and vector dimension. Every task derives identical codes from the seed."""

    def __init__(self, shape: CodeShape, dimensions: int):
        rng = np.random.default_rng([shape.seed, dimensions])
        block_dim = ceil(max(dimensions, MIN_DIMENSIONS) / shape.blocks)
        self.shape = shape
        self.height = _cap_height(
            block_dim * shape.blocks, PASSES / shape.words**shape.blocks
        )
        # Codebooks indexed by code and block, with codewords as columns, rotated back into the input space.
        self.books = []
        for _ in range(shape.codes):
            rotation, _ = np.linalg.qr(
                rng.normal(size=(block_dim * shape.blocks, dimensions))
            )
            codewords = (
                normalize_rows(rng.normal(size=(shape.blocks, shape.words, block_dim)))
                / shape.blocks**0.5
            )
            rotated = codewords @ rotation.reshape(shape.blocks, block_dim, dimensions)
            self.books.append(rotated.transpose(0, 2, 1).astype(np.float32))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for every filter the unit vectors pass, sorted by row, then filter."""
        matches = [
            self._decode(vectors.astype(np.float32), code_index)
            for code_index in range(self.shape.codes)
        ]
        rows, filter_ids = map(np.concatenate, zip(*matches))
        order = np.lexsort((filter_ids, rows))
        return rows[order], filter_ids[order]

    def _decode(
        self, vectors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code block by block, pruning candidates that can no longer reach the cap height."""
        scores = vectors @ self.books[code_index]
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.arange(len(vectors))
        filter_ids = np.full(len(vectors), code_index)
        margin = slack
        for block_scores, block_max in zip(scores, max_scores):
            codeword_rows, codewords = np.divmod(
                np.flatnonzero(block_scores >= (block_max - slack)[:, None]),
                self.shape.words,
            )
            counts = np.bincount(codeword_rows, minlength=len(vectors))
            parents = parent_indices(counts[rows])
            next_codewords = codewords[
                concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            ]
            rows = rows[parents]
            filter_ids = filter_ids[parents] * self.shape.words + next_codewords
            margin = margin[parents] - (
                block_max[rows] - block_scores[rows, next_codewords]
            )
            rows = rows[margin >= 0]
            filter_ids = filter_ids[margin >= 0]
            margin = margin[margin >= 0]
        return rows, filter_ids


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize nonzero vectors, rescaling first so that squaring doesn't overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the inner product threshold of a cap that covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
