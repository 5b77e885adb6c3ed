"""Sample distinct SentencePiece segmentations of a text, and decode token ids back to text.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of
them without replacement (Kool et al., "Stochastic beams and where to find them", 2019). An A*
search finds the top k without enumerating the rest (Maddison et al., "A* sampling", 2014): a
hypothesis is a set of paths through the lattice, and its priority is their maximum perturbed score,
which is itself a Gumbel variable and can be sampled directly.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from feedtide.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    to_bytes,
)
from feedtide.llm.lattice import Lattice, PieceTrie

SAMPLES = 3
INVERSE_TEMPERATURE = 0.5

_SPACE_MARK = "▁"
_SCORE_COLUMNS = ("log_prob", "perturbed", "log_inclusion")
_BATCH_BYTES = 2**19

# When |x| exceeds this, 1 + exp(x) rounds to its larger term in double precision.
_LOG_PROB_CUTOFF = 37.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary as a unigram model. ``surfaces`` maps each id to its bytes."""

    surfaces: tuple[bytes, ...]
    log_probs: np.ndarray
    text_ids: tuple[int, ...]
    byte_ids: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, model_file: str | Path) -> "PieceModel":
        """Load a lossless model, which requires byte fallback and identity normalisation.

        A BPE model stores ranks instead of probabilities. The ranks are converted to probabilities
        with Zipf's law, so samples can include segmentations that BPE merges would not produce.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        ids, probe = range(len(model)), "Aﬁ  \n"
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        normalised = model.normalize(probe).replace(_SPACE_MARK, " ")
        if model.unk_id() in byte_ids or normalised not in (probe, f" {probe}"):
            raise ValueError(
                f"{model_file} needs byte fallback and identity normalisation"
            )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        text_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        for piece_id in text_ids:
            surfaces[piece_id] = (
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, np.round(scores)):
            frequencies = 1 / np.arange(1, len(text_ids) + 1)
            scores[text_ids] = np.log(frequencies / frequencies.sum())
        scores[byte_ids] = scores[text_ids].min()
        all_surfaces = tuple(surfaces.get(piece_id, b"") for piece_id in ids)
        return cls(all_surfaces, scores, tuple(text_ids), byte_ids, normalised != probe)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Encoded text round-trips exactly.

        Null, control and unknown ids are skipped, invalid UTF-8 bytes become U+FFFD, and a null
        array returns null.
        """
        return make_valid_utf8(arrow_udf(self.spell, "binary")(ids).cast("string"))

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode a batch of id arrays to raw bytes, without the UTF-8 validation of `decode`."""
        indices = (
            ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self.surfaces)) + 1
        )
        data, ends = to_bytes(
            pa.array([b"", *self.surfaces, b""], pa.large_binary()).take(indices)
        )
        decoded = from_bytes(
            data, ends[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        if self.leading_space:
            stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
            decoded = pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)
        return pc.if_else(ids.is_valid(), decoded, None)


def sample_segmentations(
    documents: DataFrame,
    model: PieceModel,
    samples: int = SAMPLES,
    inverse_temperature: float = INVERSE_TEMPERATURE,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    Each row has the ``doc_id``, the zero-based ``sample`` index, the token ``ids``, and a
    ``round_trips`` flag for whether they decode to the text. ``log_prob`` is the log-probability
    normalised over all segmentations of the text, and ``perturbed`` is the Gumbel-perturbed score
    that orders the samples. ``log_inclusion`` is the log inclusion probability given the best
    unsampled score; weighting by the inverse of that probability makes a sum over samples unbiased.

    The noise depends only on ``seed`` and the row's id, so results are deterministic across
    partitionings and task retries. Duplicate rows get identical samples, and null ids share one
    random stream. A null or empty text yields one sample with no ids. Other columns are ignored.
    """
    input_df = documents.select(
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
        xxhash64(col(id_column).cast("string"), lit(seed)).alias("seed"),
    )
    scores = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
    return input_df.mapInArrow(
        partial(_sample_batches, model, samples, inverse_temperature),
        f"doc_id {input_df.dtypes[0][1]}, sample int, ids array<int>, round_trips boolean, {scores}",
    )


class _Walk(NamedTuple):
    """A random walk: uniform ``draws`` per offset, the edges ``taken`` and offsets ``visited``."""

    draws: np.ndarray
    taken: np.ndarray
    visited: np.ndarray


class _Path(NamedTuple):
    """A sample's ``edges``: a fixed prefix and a sampled suffix. Suffix steps start at ``offsets``;
    ``costs`` is the cumulative negative log-probability before each step and after the last.
    """

    edges: np.ndarray
    offsets: np.ndarray
    costs: np.ndarray


class _Hypothesis(NamedTuple):
    """The segmentations that first diverge from ``path`` within ``steps``, via ``edge`` if set."""

    path: _Path
    steps: range
    edge: int | None = None


def _sample_batches(
    model: PieceModel,
    samples: int,
    inverse_temperature: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trie = None
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        trie = trie or PieceTrie(
            {model.surfaces[i]: i for i in model.text_ids}, model.byte_ids
        )
        data, offsets = to_bytes(batch["text"])
        if model.leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(non_empty)
        lattice = Lattice(trie, inverse_temperature * model.log_probs, data, offsets)

        rngs = [
            np.random.default_rng(seed % 2**64) for seed in batch["seed"].to_pylist()
        ]
        sizes = np.diff(offsets).tolist()
        draws = [rng.random((samples, size)) for rng, size in zip(rngs, sizes)]
        walks = []
        for walk_draws in np.hstack(draws):
            taken = lattice.walk(walk_draws)
            walks.append(_Walk(walk_draws, taken, np.flatnonzero(taken >= 0)))

        spans = zip(rngs, offsets.tolist(), offsets[1:].tolist())
        results = [_search_segmentations(lattice, walks, *span) for span in spans]
        counts = np.array([len(doc_samples) for doc_samples in results])
        paths, *scores = zip(
            *(sample for doc_samples in results for sample in doc_samples)
        )
        id_offsets = sizes_to_offsets([len(path) for path in paths]).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            id_offsets, lattice.piece.take(np.concatenate(paths))
        )
        source_rows = batch.take(np.repeat(np.arange(len(counts)), counts))
        texts = source_rows["text"].cast(pa.binary()).fill_null(b"")
        columns = {
            "doc_id": source_rows["doc_id"],
            "sample": concat_ranges(np.zeros_like(counts), counts).astype(np.int32),
            "ids": ids,
            "round_trips": pc.equal(model.spell(ids), texts),
        }
        yield pa.record_batch(
            columns | dict(zip(_SCORE_COLUMNS, map(np.array, scores)))
        )


def _search_segmentations(
    lattice: Lattice, walks: list[_Walk], rng: np.random.Generator, start: int, end: int
) -> list[tuple[np.ndarray, float, float, float]]:
    """Return the edges and three scores of each sample of the text from ``start`` to ``end``."""
    frontier = _Frontier(lattice, rng)
    perturbed = rng.gumbel()
    prefix = np.empty(0, np.int64)
    cost = 0.0
    offset = start
    samples = []
    for walk in walks:
        if samples:
            perturbed, prefix, cost, offset = frontier.pop()
        path = _complete_path(lattice, walk, prefix, cost, offset, end)
        samples.append((path.edges, -float(path.costs[-1]), perturbed))
        frontier.push(_Hypothesis(path, range(len(path.offsets))), perturbed)
        if frontier.best() == -math.inf:
            break
    return [
        (*sample, _gumbel_log_survival(frontier.best(), sample[1]))
        for sample in samples
    ]


class _Frontier:
    """A max-priority queue of hypotheses that together cover every segmentation not yet emitted."""

    def __init__(self, lattice: Lattice, rng: np.random.Generator) -> None:
        self._lattice, self._noise = lattice, rng
        self._heap, self._arrivals = [], count()

    def best(self) -> float:
        return -self._heap[0][0] if self._heap else -math.inf

    def push(self, hypothesis: _Hypothesis, upper_bound: float) -> None:
        """Enqueue with a Gumbel priority truncated at ``upper_bound``, the last emitted score."""
        path, steps, edge = hypothesis
        log_mass = -path.costs.item(steps.start)
        if edge is not None:
            log_mass += self._lattice.log_prob.item(edge)
        elif (diverge_prob := -math.expm1(-log_mass - path.costs.item(steps.stop))) > 0:
            log_mass += math.log(diverge_prob)
        else:
            return
        gumbel = log_mass + self._noise.gumbel()
        priority = min(gumbel, upper_bound) - math.log1p(
            math.exp(-abs(gumbel - upper_bound))
        )
        heapq.heappush(self._heap, (-priority, next(self._arrivals), hypothesis))

    def pop(self) -> tuple[float, np.ndarray, float, int]:
        """Pop the best hypothesis and return its score and a prefix's edges, cost and end offset.

        The prefix ends with the edge that diverges from the parent path. It can be sampled because
        the best member of a hypothesis is distributed like a random one. The remainder is split
        and re-queued as earlier steps, later steps, and the other edges at the diverging step.
        """
        neg_priority, _, (path, steps, edge) = heapq.heappop(self._heap)
        lattice, step = self._lattice, steps.start
        if edge is None:
            low = path.costs.item(steps.start)
            high = path.costs.item(steps.stop)
            cost = low - math.log1p(self._noise.random() * math.expm1(low - high))
            step = (
                int(
                    path.costs.searchsorted(min(cost, math.nextafter(high, 0)), "right")
                )
                - 1
            )
        offset = path.offsets.item(step)
        num_shared = len(path.edges) - len(path.offsets) + step
        if edge is None:
            alternatives = [
                e for e in lattice.edges_at(offset) if e != path.edges[num_shared]
            ]
            edge = max(
                alternatives,
                key=lambda e: lattice.log_prob.item(e) + self._noise.gumbel(),
            )
            remainder = [
                (range(steps.start, step), None),
                (range(step + 1, steps.stop), None),
            ]
            remainder += [(range(step, step + 1), e) for e in alternatives if e != edge]
            for part in remainder:
                self.push(_Hypothesis(path, *part), -neg_priority)
        prefix = np.concatenate([path.edges[:num_shared], [edge]])
        cost = path.costs.item(step) - lattice.log_prob.item(edge)
        return -neg_priority, prefix, cost, lattice.follow(offset, edge)


def _complete_path(
    lattice: Lattice,
    walk: _Walk,
    prefix: np.ndarray,
    cost: float,
    offset: int,
    end: int,
) -> _Path:
    """Complete ``prefix`` with the walk's draws, reusing its edges from the first common offset."""
    edges, offsets = [], []
    while offset < end and walk.taken[offset] < 0:
        offsets.append(offset)
        edges.append(lattice.pick(offset, walk.draws[offset]))
        offset = lattice.follow(offset, edges[-1])
    tail_offsets = walk.visited[
        walk.visited.searchsorted(offset) : walk.visited.searchsorted(end)
    ]
    edges = np.concatenate(
        [prefix, np.array(edges, np.int64), walk.taken.take(tail_offsets)]
    )
    costs = np.concatenate(
        [[cost], -lattice.log_prob.take(edges[len(prefix) :])]
    ).cumsum()
    return _Path(
        edges, np.concatenate([np.array(offsets, np.int64), tail_offsets]), costs
    )


def _gumbel_log_survival(threshold: float, location: float) -> float:
    """Return the log-probability that a Gumbel variable at ``location`` exceeds ``threshold``."""
    gap = location - threshold
    if abs(gap) > _LOG_PROB_CUTOFF:
        return min(gap, 0.0)
    return math.log(-math.expm1(-math.exp(gap)))
