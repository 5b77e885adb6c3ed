"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring").

Each token in turn is masked and predicted from its left and right context, and a document's score
is the sum of those log-probabilities. A token is a lowercased run of letters and digits, or a run
of ASCII punctuation. The vocabulary and the network are learned from the whole corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    desc,
    exp,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from feedtide.llm.batches import from_bytes, sizes_to_offsets, split_batches, to_bytes
from feedtide.llm.window_network import NUM_SYMBOLS, WindowNetwork
from feedtide.runtime import materialize

TRAINING_ROUNDS = 4
TOKENS_PER_SHARD = 1_000_000

# Each symbol group has one bucket for a range of rare tokens, followed by seven common tokens.
_GROUP_SIZE = 8
_VOCABULARY_SIZE = NUM_SYMBOLS // _GROUP_SIZE * (_GROUP_SIZE - 1)

_MODELS_PER_TASK = 16
_BATCH_BYTES = 2**20
_UNUSED_FREQUENCY = 1e-6
_MODEL_SCHEMA = "shard long, tokens long, parameters binary"

_GAP, _WORD, _PUNCTUATION = range(3)
_PREFIX_BYTES = 4
_HASH_BITS = 31
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network with the sorted keys of its common tokens and the distinct token count per symbol.

    Rare and unseen tokens are bucketed by alphabetical range and share their bucket's probability
    equally.
    """

    vocabulary: np.ndarray
    tokens_per_symbol: np.ndarray
    network: WindowNetwork

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

        Texts are scored in full, in nats and without a shuffle. A null or blank text has no tokens,
        a log-likelihood of 0 and a null perplexity. Duplicate rows and rows with null ids are
        scored normally. Other columns are ignored.
        """
        df = documents.select(id_column, text_column).toDF("doc_id", "text")
        schema = f"doc_id {df.dtypes[0][1]}, tokens long, log_likelihood double"
        perplexity = exp(-try_divide("log_likelihood", "tokens"))
        return df.mapInArrow(self._score, schema).withColumn(
            "pseudo_perplexity", perplexity
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = [self.vocabulary, self.tokens_per_symbol, *vars(self.network).values()]
        names = ["vocabulary", "tokens_per_symbol", *vars(self.network)]
        table = pa.table([pa.array([array]) for array in arrays], names)
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedLanguageModel":
        table = spark.read.parquet(path).toArrow()
        vocabulary, token_counts, *network = (
            col[0].values.to_numpy() for col in table.columns
        )
        return cls(vocabulary, token_counts, WindowNetwork(*network))

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_shares = -np.log(self.tokens_per_symbol)
        for batch, keys, sizes in _tokenise_batches(batches):
            symbols = _lookup_symbols(self.vocabulary, keys)
            scores = (
                self.network.log_probabilities(symbols, sizes) + log_shares[symbols]
            )
            totals = np.bincount(
                np.arange(len(sizes)).repeat(sizes), scores, len(sizes)
            )
            columns = [batch["doc_id"], sizes, totals.astype(float)]
            yield pa.record_batch(columns, names=["doc_id", "tokens", "log_likelihood"])


def fit_language_model(
    documents: DataFrame,
    rounds: int = TRAINING_ROUNDS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> MaskedLanguageModel:
    """Build the vocabulary from token counts, then train with every token masked exactly once.

    Rows are split into ``rounds``, and within a round into shards of about ``tokens_per_shard``
    tokens. Each shard trains a copy of the network, and the parameters are averaged before the
    next round (McDonald et al., "Distributed training strategies for the structured perceptron",
    2010). Rows are assigned by hash, so the model is unaffected by input partitioning or executor
    loss. Null texts are treated as empty, and an empty corpus produces a model with an empty
    vocabulary.
    """
    df = documents.select(id_column, text_column).toDF("doc_id", "text")
    counts = df.select("text").mapInArrow(_count_tokens, "key long, count long")
    counts = materialize(
        counts.groupBy("key").agg(F.sum("count").alias("count")), "tokens"
    )
    top_tokens = counts.orderBy(desc("count"), "key").limit(_VOCABULARY_SIZE)
    vocabulary = np.sort(top_tokens.toArrow()["key"].to_numpy())
    occurrences, distinct_counts = _symbol_totals(counts, vocabulary)

    # Reserve one extra count in each rare-token bucket for unseen tokens.
    unseen = np.zeros(NUM_SYMBOLS)
    unseen[
        : max(len(vocabulary) * _GROUP_SIZE // (_GROUP_SIZE - 1), 1) : _GROUP_SIZE
    ] = 1
    network = WindowNetwork.untrained(occurrences + unseen + _UNUSED_FREQUENCY, seed)
    num_shards = math.ceil(occurrences.sum() / (rounds * tokens_per_shard))
    hashed = df.select(xxhash64("doc_id", "text", lit(seed)).alias("order"), "text")
    for round_idx in range(rounds if num_shards else 0):
        subset = hashed.filter(pmod(F.hash("order"), lit(rounds)) == round_idx)
        encoded = subset.mapInArrow(
            partial(_encode, vocabulary), "order long, symbols binary"
        )
        network = _train_round(network, encoded, num_shards)
    return MaskedLanguageModel(
        vocabulary, np.maximum(distinct_counts + unseen, 1), network
    )


def _symbol_totals(counts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return the occurrence count and distinct token count of each symbol."""

    def keys_to_symbols(keys: pa.Array) -> pa.Array:
        return pa.array(_lookup_symbols(vocabulary, keys.to_numpy()))

    mapped = counts.select(
        arrow_udf(keys_to_symbols, "long")("key").alias("symbol"), "count"
    )
    aggregated = mapped.groupBy("symbol").agg(F.sum("count"), count("*")).toArrow()
    symbols, *sums = (col.to_numpy() for col in aggregated.columns)
    totals = np.zeros((2, NUM_SYMBOLS))
    totals[:, symbols] = sums
    return totals


def _train_round(
    network: WindowNetwork, encoded: DataFrame, num_shards: int
) -> WindowNetwork:
    sharded = encoded.withColumn("shard", pmod("order", lit(num_shards)))
    models = sharded.groupBy("shard").applyInArrow(
        lambda table: _train_shard(network, table), _MODEL_SCHEMA
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / _MODELS_PER_TASK)
        resharded = models.withColumn("into", F.col("shard") % num_shards)
        models = resharded.groupBy("into").applyInArrow(_average_models, _MODEL_SCHEMA)
    for model in models.collect():
        network = replace(
            network, parameters=np.frombuffer(model.parameters, np.float32)
        )
    return network


def _train_shard(network: WindowNetwork, encoded: pa.Table) -> pa.Table:
    data, offsets = to_bytes(encoded.sort_by("order")["symbols"].combine_chunks())
    symbols = data.view(np.uint16)
    shard = encoded["shard"][0].as_py()
    trained = network.trained_on(symbols, np.diff(offsets) // symbols.itemsize, shard)
    return _model_row(shard, len(symbols), trained.parameters)


def _average_models(models: pa.Table) -> pa.Table:
    weights = models["tokens"].to_numpy() + 1e-9
    mean = sum(
        weights[row]
        / weights.sum()
        * np.frombuffer(models["parameters"][row].as_py(), np.float32)
        for row in np.argsort(models["shard"].to_numpy())
    )
    return _model_row(models["into"][0].as_py(), pc.sum(models["tokens"]).as_py(), mean)


def _model_row(shard: int, num_tokens: int, parameters: np.ndarray) -> pa.Table:
    serialised = parameters.astype(np.float32).tobytes()
    return pa.table(
        {"shard": [shard], "tokens": [num_tokens], "parameters": [serialised]}
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, keys, _ in _tokenise_batches(batches):
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), names=["key", "count"]
        )


def _encode(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, keys, sizes in _tokenise_batches(batches):
        symbols = from_bytes(
            _lookup_symbols(vocabulary, keys).astype(np.uint16), sizes_to_offsets(sizes)
        )
        yield pa.record_batch({"order": batch["order"], "symbols": symbols})


def _lookup_symbols(vocabulary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(vocabulary):
        return np.zeros(len(keys), np.int64)
    rank = np.maximum(vocabulary.searchsorted(keys, side="right") - 1, 0)
    group = rank // (_GROUP_SIZE - 1)
    return np.where(vocabulary[rank] == keys, rank + group + 1, group * _GROUP_SIZE)


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches, each with its token keys and per-row token counts.

    A key is a token's leading bytes followed by a hash of the full token, so keys sort
    alphabetically by prefix and related words, such as those of one language, share branches of
    the network's output.
    """
    byte_classes = np.full(256, _WORD, np.uint8)
    byte_classes[: ord(" ") + 1] = _GAP
    byte_classes[list(string.punctuation.encode())] = _PUNCTUATION
    powers = inverses = np.empty(0, np.uint64)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        data, offsets = to_bytes(pc.utf8_lower(batch["text"]))
        classes = byte_classes.take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[boundaries[:-1]] != _GAP)
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]

        if len(powers) < len(data):
            bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
            powers, inverses = bases.repeat(len(data) + _BATCH_BYTES // 4, 1).cumprod(
                axis=1
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[: len(data)] * data, out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * inverses[starts] * np.uint64(_HASH_BASE)
        keys = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        for byte_idx in range(_PREFIX_BYTES):
            byte = data.take(starts + byte_idx, mode="clip") * (
                starts + byte_idx < ends
            )
            keys |= byte.astype(np.int64) << (
                _HASH_BITS + 8 * (_PREFIX_BYTES - 1 - byte_idx)
            )
        yield batch, keys, np.diff(starts.searchsorted(offsets))
