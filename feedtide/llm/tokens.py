"""Tokenise documents into pieces of token ids, using any ``tokenizers`` JSON vocabulary.

Ids are stored as one binary value per piece, as little-endian unsigned 32-bit integers. Training
loaders read that format, and it is far cheaper to shuffle than an array.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from feedtide.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    to_bytes,
)

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 6 * 2**20
_WORDS_PER_TEXT = 256

# Characters that a regular expression may treat as whitespace.
_ASCII_SPACES = "\t\n\v\f\r "
_OTHER_SPACES = "\x1c\x1d\x1e\x1f\x85\xa0 ᠎        " "       　"


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields only that id. Documents
    longer than ``max_length`` ids are split, and only the first piece can be shorter than that.
    Every row is tokenised, including duplicates and null ids; other columns are ignored.
    The tokenizer file is read on the driver and serialised with the tasks.
    """
    input_df = documents.select(id_column, text_column).toDF("doc_id", "text")
    tokenise = partial(
        _tokenise_and_split,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        max_length,
        end_id,
    )
    return input_df.mapInArrow(
        tokenise,
        f"doc_id {input_df.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def _tokenise_and_split(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        encoder = encoder or _Encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // max_length)
        doc_index = np.repeat(np.arange(len(sizes)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            sizes[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_length
        )
        start = np.maximum(end - max_length, 0)
        columns = {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": from_bytes(ids, sizes_to_offsets(end - start)),
        }
        yield pa.record_batch(columns)


class _Encoder:
    """Wraps a tokenizer to encode each distinct word only once per batch, with identical output.

    The byte-level pre-tokenizer always splits where whitespace begins, so a word with its leading
    whitespace has the same ids in any context. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = to_bytes(texts)
        if self._token_bytes is None:
            return self._encode_spans(data, offsets)
        is_boundary = _whitespace_start_mask(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = from_bytes(data, bounds).dictionary_encode()
        ids, id_offsets = to_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. For speed, concatenate words that the tokenizer will split again."""
        data, offsets = to_bytes(words)
        starts_span = ~_whitespace_start_mask(data)[offsets]
        starts_span[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_spans(data, offsets[starts_span])
        return from_bytes(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_spans(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        texts = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(bounds.tolist())
        )
        ids = [np.array(encode([text])[0].ids, ID_TYPE) for text in texts]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), sizes_to_offsets(
            [len(span) for span in ids]
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless this is plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocab = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocab.keys() >= set(ByteLevel.alphabet())
        and all(re.fullmatch("[!-~]+", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocab.values()) + 1, np.int32)
    sizes[list(vocab.values())] = list(map(len, vocab))
    return sizes


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets in UTF-8 ``data`` where ASCII whitespace follows non-whitespace."""
    is_space = np.zeros(256, bool)
    is_space[list(_ASCII_SPACES.encode())] = True
    # Indexed by the last two bytes before an offset.
    after_space = np.zeros((256, 256), bool)
    for space in map(str.encode, _ASCII_SPACES + _OTHER_SPACES):
        after_space[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    space_offsets = np.flatnonzero(is_space.take(data[2:])) + 2
    mask = np.zeros(len(data) + 1, bool)
    mask[space_offsets] = ~after_space[data[space_offsets - 2], data[space_offsets - 1]]
    return mask
