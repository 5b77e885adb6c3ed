"""Document and span fingerprints based on polynomial prefix hashes.

A single pass computes the hash of every prefix of a text (Karp and Rabin, 1987). Any span can then
be hashed or compared in constant time, and a binary search finds the longest common extension of
two texts from any two positions. Three independent moduli give 93 bits, which rules out accidental
collisions but not adversarial ones.

These are column functions, so they need no shuffle and preserve duplicate rows and other columns.
Positions are zero-based code point offsets, texts are hashed in full, and null is treated as empty.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array

from feedtide.llm.batches import make_row_udf

# The three largest primes below 2^31, and an arbitrary base for each.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_664_525_017, 1_812_433_253)

_MODULI = np.array(MODULI)

_COMPARISON_SCHEMA = """struct<n_chars: long, fingerprint: string, others: array<struct<
    fingerprint: string, common_prefix: long, common_suffix: long, likeness: double>>>"""


def fingerprint(text: Column | str) -> Column:
    """Return a fingerprint string shared by equal texts and equal spans in `span_fingerprints`."""
    return _make_hash_udf(
        lambda hash_prefixes, text: hash_prefixes(text).span(), "string"
    )(text)


def span_fingerprints(text: Column | str, spans: Column) -> Column:
    """Return the fingerprint of each (start, length) struct in ``spans``; null if out of bounds."""

    def hash_spans(
        hash_prefixes: Callable, text: str | None, spans: list | None
    ) -> list:
        text = hash_prefixes(text)
        return [
            text.span(*span) if text.holds(*span) else None
            for span in _structs_to_pairs(spans)
        ]

    return _make_hash_udf(hash_spans, "array<string>")(text, spans)


def longest_common_extensions(
    text: Column | str, other: Column | str, starts: Column
) -> Column:
    """Return the match length from each struct of two start positions; null if out of bounds."""

    def compute_extensions(
        hash_prefixes: Callable,
        text: str | None,
        other: str | None,
        starts: list | None,
    ) -> list:
        left = hash_prefixes(text)
        right = hash_prefixes(other)
        return [
            (
                left.extension(left_pos, right, right_pos)
                if left.holds(left_pos) and right.holds(right_pos)
                else None
            )
            for left_pos, right_pos in _structs_to_pairs(starts)
        ]

    return _make_hash_udf(compute_extensions, "array<long>")(text, other, starts)


def compare(text: Column | str, *others: Column | str) -> Column:
    """Return a text's ``n_chars`` and ``fingerprint``, and a comparison with each of ``others``.

    Each comparison has the other text's ``fingerprint``, the ``common_prefix`` length, the
    non-overlapping ``common_suffix`` length, and ``likeness``: the fraction of the longer text that
    the prefix and suffix cover. It is 1 only for identical texts, and stays high after a single
    local edit.
    """

    def compare_texts(hash_prefixes: Callable, text: str | None, others: list) -> tuple:
        left, comparisons = hash_prefixes(text), []
        for right in map(hash_prefixes, others):
            prefix_length = left.extension(0, right, 0)
            suffix_length = left.extension(
                left.length, right, right.length, direction=-1
            )
            suffix_length = min(
                suffix_length, left.length - prefix_length, right.length - prefix_length
            )
            max_length = max(left.length, right.length)
            similarity = (
                (prefix_length + suffix_length) / max_length if max_length else 1.0
            )
            comparisons.append((right.span(), prefix_length, suffix_length, similarity))
        return left.length, left.span(), comparisons

    return _make_hash_udf(compare_texts, _COMPARISON_SCHEMA)(text, array(*others))


def _make_hash_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Build a UDF that shares one power table across all rows in a task."""
    return make_row_udf(
        partial(func, partial(_PrefixHashes, _PowerTable())), return_type
    )


def _structs_to_pairs(structs: list[dict | None] | None) -> list[tuple]:
    return [
        tuple(struct.values()) if struct else (None, None) for struct in structs or []
    ]


class _PowerTable:
    """Cached powers of the bases, doubled in size as needed to cover the longest text seen."""

    def __init__(self) -> None:
        self._table = np.ones((len(MODULI), 1), np.int64)

    def first(self, count: int) -> np.ndarray:
        while (num_cached := self._table.shape[1]) < count:
            multipliers = np.array(
                [[pow(base, num_cached, prime)] for base, prime in zip(BASES, MODULI)]
            )
            self._table = np.hstack(
                [self._table, self._table * multipliers % _MODULI[:, None]]
            )
        return self._table[:, :count]


class _PrefixHashes:
    """Prefix hashes per modulus: entry i is the sum of (code point + 1) * base^k over k < i."""

    def __init__(self, powers: _PowerTable, text: str | None) -> None:
        code_points = np.frombuffer((text or "").encode("utf-32-le"), "<i4") + np.int64(
            1
        )
        self.length = len(code_points)
        self.powers = powers.first(self.length + 1)
        self.sums = np.zeros(self.powers.shape, np.int64)
        for sums, powers, prime in zip(self.sums, self.powers, MODULI):
            terms = code_points * powers[:-1]
            np.cumsum(terms - terms // prime * prime, out=sums[1:])
            sums -= sums // prime * prime

    def holds(self, start: int | None, length: int | None = 0) -> bool:
        return (
            None not in (start, length) and 0 <= start <= start + length <= self.length
        )

    def span(self, start: int = 0, length: int | None = None) -> str:
        end = self.length if length is None else start + length
        shifted_hashes = (self.sums[:, end] - self.sums[:, start]).tolist()
        residues = [
            value * pow(base, -start, prime) % prime
            for value, base, prime in zip(shifted_hashes, BASES, MODULI)
        ]
        return "".join(f"{number:08x}" for number in (end - start, *residues))

    def extension(
        self, pos: int, other: "_PrefixHashes", other_pos: int, direction: int = 1
    ) -> int:
        """Return the longest match length from two positions, backwards if ``direction`` is -1."""
        # Scale each side by the other's power to align the hashes without modular division.
        scale = other.powers[:, other_pos]
        other_scale = self.powers[:, pos]
        initial_diff = (
            self.sums[:, pos] * scale - other.sums[:, other_pos] * other_scale
        ) % _MODULI

        def spans_differ(length: int) -> bool:
            offset = direction * length
            diff = (
                self.sums[:, pos + offset] * scale
                - other.sums[:, other_pos + offset] * other_scale
            )
            return (diff % _MODULI).tobytes() != initial_diff.tobytes()

        max_length = (
            min(self.length - pos, other.length - other_pos)
            if direction > 0
            else min(pos, other_pos)
        )
        if not max_length or spans_differ(1):
            return 0
        return bisect_left(range(1, max_length + 1), True, key=spans_differ)
