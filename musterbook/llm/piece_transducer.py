"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

    input  o  normaliser  o  lexicon with byte fallback  o  merge filter

The shortest path through the composition gives the token ids. For a unigram model it is determined by the lexicon
weights (the negated scores). BPE scores only define merge priority, so the lowest-cost path can differ from the BPE
result. The merge filter, whose state is the previous piece, therefore allows two adjacent pieces only if running BPE
on their concatenated text yields exactly those two. Only one path satisfies this constraint at every position: the
BPE tokenization (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.llm.arrays import (
    binary_array,
    flatten_bytes,
    group_offsets,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from musterbook.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel

# SentencePiece's whitespace marker. Inside the cascade it is replaced with a plain space.
SPACE_SIGN = "▁"
SPACE = 0x20
# SentencePiece's unknown-character penalty (added to the highest piece cost) and its decoded text for an unknown id.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

_ARC_BATCH_SIZE = 30_000


class PieceTransducer:
    """The compiled transducer cascade. Memory use scales with the vocabulary: about 10 MB for 32,000 pieces."""

    def __init__(self, model: PieceModel):
        texts = [piece.replace(SPACE_SIGN, " ") for piece in model.pieces]
        ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if model.kinds[piece_id] == NORMAL
        }
        self.unknown = model.kinds.index(UNKNOWN)
        self.normaliser = _Normaliser(model)
        # True if no piece spans a word boundary, so words can be encoded independently.
        self.splits_words = not any(" " in text.lstrip(" ") for text in ids)
        self._filter = _MergeFilter(ids, model.scores) if model.merges_pairs else None
        self._lexicon = _Lexicon(
            self._filter.reachable if self._filter else ids, self.unknown
        )
        self._weights = -np.array(model.scores)
        self._weights[self.unknown] = self._weights.max() + UNKNOWN_PENALTY
        self._byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._surfaces = pa.array(
            list(map(_surface_form, texts, model.kinds)), pa.binary()
        )
        self._has_prefix = np.array(
            [model.adds_prefix and text in ids and text[0] == " " for text in texts]
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each text. Inputs must be normalised and non-empty."""
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = np.searchsorted(byte_offsets, offsets)
        starts, pieces = self._shortest_paths(
            offsets, *self._lexicon.compose(code_points, offsets)
        )

        is_unknown = pieces == self.unknown
        counts = np.where(is_unknown, np.diff(byte_offsets)[starts], 1)
        ids = np.repeat(pieces, counts).astype(np.int32)
        ids[ids == self.unknown] = self._byte_ids[
            data[concat_ranges(byte_offsets[starts[is_unknown]], counts[is_unknown])]
        ]
        return list_array(
            ids, lengths_to_offsets(counts)[np.searchsorted(starts, offsets)]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of token ids to bytes, stripping the prefix space added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        bounds = byte_offsets[offsets]
        text_starts = bounds[:-1][np.diff(bounds) > 0]
        prefixes = text_starts[
            self._has_prefix[
                ids[np.searchsorted(byte_offsets, text_starts, "right") - 1]
            ]
        ]
        return binary_array(
            np.delete(data, prefixes), bounds - np.searchsorted(prefixes, bounds)
        )

    def _shortest_paths(
        self,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and piece ids of the arcs on each text's shortest path.

        Composition with the merge filter turns each lattice arc into a state. States are relaxed in order of
        position within the text, vectorized across all texts. Unreachable states are not expanded.
        """
        text_idx = parent_indices(np.diff(offsets))[starts]
        order = np.argsort(starts - offsets[text_idx], kind="stable")
        text_idx = text_idx[order]
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        depth = starts - offsets[text_idx]
        weights = self._weights[pieces]
        by_end = np.argsort(ends, kind="stable")
        in_degree = np.bincount(ends, minlength=offsets[-1] + 1)
        in_offsets = lengths_to_offsets(in_degree)
        cost = np.where(depth == 0, weights, np.inf)
        backpointers = np.full(len(starts), -1)
        for batch_start in range(
            np.searchsorted(depth, 1), len(starts), _ARC_BATCH_SIZE
        ):
            nodes = starts[batch_start : batch_start + _ARC_BATCH_SIZE]
            source = by_end[concat_ranges(in_offsets[nodes], in_degree[nodes])]
            target = batch_start + parent_indices(in_degree[nodes])
            active = np.flatnonzero((source >= batch_start) | (cost[source] < np.inf))
            if self._filter:
                active = active[
                    self._filter.allows(pieces[source[active]], pieces[target[active]])
                ]
            source, target = source[active], target[active]
            for low, high in pairwise(group_offsets(depth[target]).tolist()):
                np.minimum.at(
                    cost,
                    target[low:high],
                    cost[source[low:high]] + weights[target[low:high]],
                )
            best = np.flatnonzero(cost[source] + weights[target] == cost[target])[::-1]
            backpointers[target[best]] = source[best]

        final_arcs = np.flatnonzero(ends == offsets[text_idx + 1])
        final_arcs = final_arcs[np.lexsort((cost[final_arcs], text_idx[final_arcs]))]
        arcs = final_arcs[group_offsets(text_idx[final_arcs])[:-1]]
        path_pieces = np.full(offsets[-1], -1)
        while len(arcs):
            path_pieces[starts[arcs]] = pieces[arcs]
            arcs = backpointers[arcs]
            arcs = arcs[arcs >= 0]
        return np.flatnonzero(path_pieces >= 0), path_pieces[path_pieces >= 0]


class _TransitionTable:
    """A sparse transition table mapping (state, symbol) to a value."""

    def __init__(self, arcs: dict[tuple[int, int], float], default: float):
        pairs = sorted(arcs)
        self._keys = np.array(
            [*(state << 32 | symbol for state, symbol in pairs), np.iinfo(np.int64).max]
        )
        self._values = np.array([*(arcs[pair] for pair in pairs), default])

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states.astype(np.int64) << 32 | symbols
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class _Normaliser:
    """A deterministic whitespace transducer. Its state is the previous byte: non-space, space, or start of text."""

    def __init__(self, model: PieceModel):
        add_prefix = model.adds_prefix
        trim = model.trims_spaces
        # Indexed by (state, input is a space): whether the arc inserts a space first, and whether it drops the byte.
        self._inserts = np.array(
            [[False, False], [trim, False], [add_prefix, add_prefix and not trim]]
        ).ravel()
        self._drops = np.array([[False, trim]] * 3).ravel()

    def compose(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_space = (data == SPACE).view(np.uint8)
        states = np.roll(is_space, 1)
        states[offsets[offsets < len(data)]] = 2
        arcs = 2 * states + is_space
        inserts = np.flatnonzero(self._inserts[arcs])
        drops = np.flatnonzero(self._drops[arcs])
        data = np.insert(
            np.delete(data, drops), inserts - np.searchsorted(drops, inserts), SPACE
        )
        offsets = (
            offsets
            + np.searchsorted(inserts, offsets)
            - np.searchsorted(drops, offsets)
        )
        return flatten_bytes(
            pc.replace_substring(binary_array(data, offsets), SPACE_SIGN, " ")
        )


class _Lexicon:
    """The Kleene closure of the vocabulary trie. Out-of-vocabulary characters take the byte fallback arc."""

    def __init__(self, ids: dict[str, int], fallback: int):
        prefixes = sorted(
            {"", *(text[:size] for text in ids for size in range(1, len(text) + 1))}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arcs = _TransitionTable(
            {
                (states[prefix[:-1]], ord(prefix[-1])): states[prefix]
                for prefix in prefixes[1:]
            },
            0,
        )
        self._outputs = np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32)
        self._fallback = fallback

    def compose(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the segmentation lattice and return the start, end and piece id of every arc."""
        starts = np.arange(len(code_points), dtype=np.int32)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        states = self._arcs.follow(np.zeros_like(code_points), code_points)
        arcs = [
            (
                starts,
                starts + 1,
                np.where(
                    self._outputs[states] < 0, self._fallback, self._outputs[states]
                ),
            )
        ]
        while len(
            active := np.flatnonzero(
                (states > 0) & (starts + len(arcs) < text_ends[starts])
            )
        ):
            starts = starts[active]
            states = self._arcs.follow(states[active], code_points[starts + len(arcs)])
            accepting = np.flatnonzero(self._outputs[states] >= 0)
            arcs.append(
                (
                    starts[accepting],
                    starts[accepting] + len(arcs) + 1,
                    self._outputs[states[accepting]],
                )
            )
        return tuple(map(np.concatenate, zip(*arcs)))


class _MergeFilter:
    """Checks which pieces can be adjacent under BPE. Arcs are computed on demand, as there are too many to store."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        splits = (
            (text, text[:pos], text[pos:])
            for text in ids
            for pos in range(1, len(text))
        )
        merge_scores = {
            (ids[a], ids[b]): scores[ids[text]]
            for text, a, b in splits
            if a in ids and b in ids
        }
        self._joins = _TransitionTable(merge_scores, -np.inf)
        # Indexed by (piece, merge step within the piece): the first symbol, last symbol and score of the next merge.
        shape = len(scores), max(map(len, ids), default=1)
        self._first, self._last = np.full((2, *shape), len(scores), np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self.reachable = {
            text: piece_id
            for text, piece_id in ids.items()
            if self._trace(text, ids, scores)
        }

    def _trace(self, text: str, ids: dict[str, int], scores: list[float]) -> bool:
        """Record the BPE merge steps for a piece's text and return whether they produce that piece."""
        piece_id, symbols = ids[text], list(text)
        for step in range(len(text)):
            self._first[piece_id, step] = ids.get(symbols[0], len(scores))
            self._last[piece_id, step] = ids.get(symbols[-1], len(scores))
            merges = [
                (-scores[ids[a + b]], pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
                if a + b in ids
            ]
            if not merges:
                break
            cost, pos = min(merges)
            self._next[piece_id, step] = -cost
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return len(symbols) == 1

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (highest score first, leftmost on ties) and check that none crosses the boundary."""
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._next.shape[1]
        right = right * self._next.shape[1]
        while len(pending):
            boundary_score = self._joins.follow(
                self._last.take(left), self._first.take(right)
            )
            left_score = self._next.take(left)
            right_score = self._next.take(right)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_first = left_score[active] >= right_score[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return allowed[pairs.indices.to_numpy()]


def _surface_form(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(text[3:5])
    return {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(kind, text).encode()
