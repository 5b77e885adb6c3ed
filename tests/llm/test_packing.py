import math
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from feedtide.llm import cutting_stock, packing, plans
from feedtide.llm.tokens import token_pieces, vocabulary_file
from tests.llm import texts
from tests.support.compare import assert_same_rows


def reference_pieces(rows, vocabulary, max_length):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(vocabulary)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *reversed(range(len(ids), 0, -max_length))]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_valid_sequences(rows, capacity):
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    return len(by_sequence)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_pieces_match_reference_tokenizer(spark, vocabulary):
    rng = Random(0)
    parts = [*"  \n\t\r\x1f\x85\xa0 　aé'1.à😀", "'s", "the", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)
    ]
    rows = [*texts.EDGE_CASE_ROWS, *enumerate(random_texts, 100)]
    pieces = token_pieces(
        texts.documents(spark, rows), vocabulary_file(vocabulary), 64, 0
    )
    assert_same_rows(pieces, reference_pieces(rows, vocabulary, 64))


def test_edge_case_documents_are_packed_without_token_loss(odd_documents):
    layout = plans.packing_layout(odd_documents).collect()
    pieces = reference_pieces(texts.EDGE_CASE_ROWS, plans.BYTE_PAIR_VOCABULARY, 2048)
    expected = [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    assert_same_rows([row[:5] for row in layout], expected)
    num_tokens = sum(row.length for row in layout)
    assert count_valid_sequences(layout, 2048) == math.ceil(num_tokens / 2048)


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = [(doc_id, texts.generate_text(doc_id, doc_id)) for doc_id in range(60)]
    vocabulary = plans.BYTE_PAIR_VOCABULARY
    pieces = token_pieces(
        texts.documents(spark, rows), vocabulary_file(vocabulary), 100, 0
    )
    restored = [
        (
            piece.doc_id,
            piece.start,
            bytes(sequence.ids[4 * piece.offset :][: 4 * piece.length]),
        )
        for sequence in packing.build_sequences(
            packing.pack_pieces(pieces, 100)
        ).collect()
        for piece in sequence.pieces
    ]
    assert_same_rows(
        restored, [row[::2] for row in reference_pieces(rows, vocabulary, 100)]
    )


def test_packing_handles_skewed_and_invalid_lengths(spark):
    length = when(col("id") % 3 == 0, 30).when(col("id") > 2, col("id") % 103 - 1)
    pieces = spark.range(3_000).select(
        "id", length.alias("length"), lit("old").alias("offset")
    )
    packed = packing.pack_pieces(pieces, 100, ["id"]).collect()
    assert_same_rows(packing.pack_pieces(pieces.repartition(3), 100, ["id"]), packed)
    valid_rows = [row for row in packed if 0 < (row.length or 0) <= 100]
    assert len(packed) == 3_000
    assert len(valid_rows) == sum(row.sequence_id is not None for row in packed)
    # The piece weights in any sequence sum to at most 6, giving a lower bound on the sequence count.
    total_weight = sum(
        (0, 2, 3, 4, 6)[bisect_right((30, 41, 60, 71), row.length)]
        for row in valid_rows
    )
    assert (
        total_weight / 6
        <= count_valid_sequences(valid_rows, 100)
        < 1.01 * total_weight / 6
    )


def test_empty_input_produces_no_sequences(no_documents):
    assert plans.packing_layout(no_documents).isEmpty()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 5) | st.integers(0, 10**13)))
def test_every_item_is_assigned_to_exactly_one_bin(histogram):
    assigned_counts = Counter()
    for configuration, num_bins in cutting_stock.plan_bins(histogram, 40).items():
        assert (
            num_bins > 0
            and 0 < sum(size * copies for size, copies in configuration) <= 40
        )
        assigned_counts.update(
            {size: copies * num_bins for size, copies in configuration}
        )
    assert assigned_counts == +Counter(histogram)


def test_plan_bins_outperforms_best_fit_decreasing():
    """Check the classic worst case for greedy packing, which uses 11/9 of the optimal bin count."""
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert (
        cutting_stock.best_fit_decreasing(Counter(), histogram, 100).total() == 11_000
    )
    assert cutting_stock.plan_bins(histogram, 100).total() == 9_000


def test_plan_bins_is_near_optimal_for_billions_of_items():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    histogram = {
        length: 10**5 * count for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        cutting_stock.plan_bins(histogram, 2048).total()
        < 1.0001 * 10**5 * lengths.sum() / 2048
    )
