"""Segmentation lattice: all ways to split texts into vocabulary pieces, with probabilities."""

from collections.abc import Mapping

import numpy as np

from feedtide.llm.batches import from_bytes, sizes_to_offsets, concat_ranges, to_bytes

_SPACE = ord(" ")
_DEAD, _ROOT = 0, 1


class PieceTrie:
    """Byte trie that finds the vocabulary pieces starting at each position of a text."""

    def __init__(self, pieces: Mapping[bytes, int], byte_ids: np.ndarray) -> None:
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        internal = {prefix[:-1] for prefix in prefixes}
        # Leaf states come last and share the last row of the transition table.
        states = [*sorted(internal), *sorted(prefixes - internal)]
        state_ids = {prefix: state for state, prefix in enumerate(states, _ROOT)}
        self._next = np.full((len(internal) + 2, 256), _DEAD, np.int32)
        for prefix in prefixes:
            self._next[state_ids[prefix[:-1]], prefix[-1]] = state_ids[prefix]
        self._piece = np.array(
            [-1] + [pieces.get(prefix, -1) for prefix in states], np.int32
        )
        self._byte_ids = byte_ids
        self.stays_within_words = not any(
            b" " in piece.lstrip(b" ") for piece in pieces
        )

    def edges(self, data: np.ndarray, is_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each position's first edge index, and each edge's piece id and end offset.

        A position's edges are ordered longest first. No piece crosses an offset flagged in
        ``is_end``. Positions with no matching piece get a byte-fallback edge.
        """
        matches = []
        degrees = np.zeros(len(data), np.int32)
        ends = np.arange(len(data))
        states = np.full(len(data), _ROOT)
        while len(ends):
            states = self._next.take(
                np.minimum(states, len(self._next) - 1) * 256 + data[ends]
            )
            ends = ends + 1
            pieces = self._piece.take(states)
            matched = np.flatnonzero(pieces >= 0)
            starts = ends[matched] - len(matches) - 1
            matches.append((starts, pieces[matched]))
            degrees[starts] += 1
            active = np.flatnonzero((states != _DEAD) & ~is_end[ends])
            ends, states = ends[active], states[active]

        first = sizes_to_offsets(np.maximum(degrees, 1))
        piece = np.empty(first[-1], np.int32)
        end = np.empty(first[-1], np.int64)
        fallback = np.flatnonzero(degrees == 0)
        piece[first[fallback]], end[first[fallback]] = (
            self._byte_ids[data[fallback]],
            fallback + 1,
        )
        next_slot = first[1:] - 1
        for length, (starts, pieces) in enumerate(matches, 1):
            slots = next_slot[starts]
            piece[slots], end[slots], next_slot[starts] = (
                pieces,
                starts + length,
                slots - 1,
            )
        return first, piece, end


class Lattice:
    """Segmentations of texts, with probability proportional to the product of their piece weights.

    A word's lattice does not depend on its position, so words are deduplicated and nodes are byte
    offsets into the distinct words. Each edge has a ``piece`` and a ``log_prob``, the
    log-probability of taking that edge from its start node.
    """

    def __init__(
        self,
        trie: PieceTrie,
        log_weights: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        is_boundary = np.zeros(len(data) + 1, bool)
        if trie.stays_within_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        word_bytes, word_starts = to_bytes(words.dictionary)
        self._node_at = concat_ranges(
            word_starts[words.indices.to_numpy()], np.diff(boundaries)
        )

        is_end = np.zeros(len(word_bytes) + 1, bool)
        is_end[word_starts] = True
        self._first, self.piece, self._end = trie.edges(word_bytes, is_end)
        # Joints (articulation points) are nodes that no edge skips. Every path visits them, so the
        # segments between them are independent and can be processed in one vectorised pass.
        max_end = np.maximum.accumulate(self._end[self._first[:-1]])
        self._is_joint = np.append(True, max_end == np.arange(1, len(max_end) + 1))
        self._joint_offsets = np.flatnonzero(self._is_joint[self._node_at])
        self._normalise(log_weights[self.piece])

    def _normalise(self, log_weights: np.ndarray) -> None:
        """Run the backward algorithm, batching nodes by distance to their next joint."""
        self.log_prob, self._cumulative = np.empty((2, len(log_weights)))
        joints = np.flatnonzero(self._is_joint)
        segment_ends = joints[1:]
        lengths = np.diff(joints)
        log_beta, distance = np.zeros(len(self._first)), 0
        while len(segment_ends):
            distance += 1
            nodes = segment_ends - distance
            degrees = self._first[nodes + 1] - self._first[nodes]
            edges = concat_ranges(self._first[nodes], degrees)
            bounds = sizes_to_offsets(degrees)
            source_idx = np.repeat(np.arange(len(nodes)), degrees)
            scores = log_weights[edges] + log_beta[self._end[edges]]
            max_scores = np.maximum.reduceat(scores, bounds[:-1])
            exp_scores = np.exp(scores - max_scores[source_idx])
            sums = np.bincount(source_idx, exp_scores)
            log_totals = max_scores + np.log(sums)
            self.log_prob[edges] = scores - log_totals[source_idx]
            cumulative = np.cumsum(exp_scores / sums[source_idx]) - source_idx
            cumulative[bounds[1:] - 1] = 1.0
            self._cumulative[edges] = cumulative
            active = np.flatnonzero(lengths > distance)
            log_beta[nodes[active]] = log_totals[active]
            segment_ends = segment_ends[active]
            lengths = lengths[active]

    def walk(self, draws: np.ndarray) -> np.ndarray:
        """Sample a path through all texts. Return the edge at each offset, or -1 inside a piece.

        ``draws`` holds one uniform random number per offset, which selects the edge there.
        """
        path = np.full(len(draws), -1)
        offsets = self._joint_offsets
        nodes = self._node_at[offsets]
        while len(nodes):
            edges = self._first[nodes]
            node_draws = draws[offsets]
            pending = np.flatnonzero(node_draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending.compress(
                    node_draws[pending] >= self._cumulative[next_edges]
                )
            path[offsets] = edges
            ends = self._end[edges]
            active = np.flatnonzero(~self._is_joint[ends])
            offsets = (offsets + ends - nodes)[active]
            nodes = ends[active]
        return path

    def edges_at(self, offset: int) -> range:
        node = self._node_at.item(offset)
        return range(self._first.item(node), self._first.item(node + 1))

    def pick(self, offset: int, draw: float) -> int:
        """Return the edge that `walk` selects at ``offset`` for the given ``draw``."""
        return next(
            edge for edge in self.edges_at(offset) if draw < self._cumulative[edge]
        )

    def follow(self, offset: int, edge: int) -> int:
        """Return the offset reached by following ``edge`` from ``offset``."""
        return offset + self._end.item(edge) - self._node_at.item(offset)
