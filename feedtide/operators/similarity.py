"""Exact set-similarity joins on word sets, with a Jaccard threshold of 3/5.

Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008): with all sets sorted by ascending word frequency, two similar sets must share a
word in their prefixes. Prefixes one word longer must share *two* (Wang et al., "Can We Beat the
Prefix Filtering?", 2012), and a word pair is far more selective than either word, so pairs are the
join keys. Long sets would generate too many pairs, so they use single-word keys.

In every comparison the larger set is the *probe* and the smaller, which needs the shorter prefix,
is *indexed*. Index entries with the same key form a *bucket*. Large buckets are handled separately
to limit skew, without losing any matches.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedtide.operators.graph import connected_components, relabel_components
from feedtide.operators.relational import (
    disable_broadcast,
    salt_bucket,
    with_expensive_column,
)
from feedtide.runtime import materialize

JACCARD_THRESHOLD = Fraction(3, 5)

# Minimum fraction of its words that a set shares with a similar set of equal or greater size.
_INDEX_OVERLAP = 2 * JACCARD_THRESHOLD / (1 + JACCARD_THRESHOLD)

# Indexed sets of up to this many words are keyed by word pairs.
_MAX_PAIR_KEY_SET_SIZE = 24

# Words with a relative frequency below 1 / _MAX_RANKED_WORDS are treated as equally rare, which
# caps the broadcast frequency table at this many rows.
_MAX_RANKED_WORDS = 100_000

# Buckets above this size are treated as skewed and skip the all-pairs comparison.
_CROWD_SIZE = 32
_CROWD_DELEGATES = 2

# Direct comparison is cheaper than indexing for up to this many candidates per item.
_MAX_DIRECT_CANDIDATES = 32


def find_similar_pairs(items: DataFrame, block: Sequence[str], side: str) -> DataFrame:
    """Return all pairs of similar items that match on the ``block`` columns and differ in ``side``.

    Items must have a unique ``id`` and at least two distinct ``words``. The result has
    ``similarity``, the ``id`` of the item whose ``side`` is false, and the ``other_id``. Only
    blocks with many items on both sides are indexed.
    """
    side_counts = [count_if(col(side) == value) for value in (False, True)]
    block_sizes = items.groupBy(*block).agg(least(*side_counts).alias("smaller_side"))
    large_blocks = block_sizes.filter(col("smaller_side") > _MAX_DIRECT_CANDIDATES)
    if large_blocks.isEmpty():
        return _find_pairs_directly(items, block, side)
    direct_pairs = _find_pairs_directly(
        items.join(large_blocks, list(block), "left_anti"), block, side
    )
    return direct_pairs.union(
        _find_pairs_by_index(
            items.join(large_blocks, list(block), "left_semi"), block, side
        )
    )


def _find_pairs_directly(
    items: DataFrame, block: Sequence[str], side: str
) -> DataFrame:
    keyed_items = items.select(struct(*block).alias("key"), side, "id", "words")
    other_items = disable_broadcast(_add_other_prefix(keyed_items.filter(side)))
    return _filter_similar_pairs(
        keyed_items.filter(~col(side)).join(other_items, "key")
    )


def _find_pairs_by_index(
    items: DataFrame, block: Sequence[str], side: str
) -> DataFrame:
    labelled_items = items.select(
        "id", "words", struct(*block).alias("block"), col(side).alias("label")
    )
    labelled_items = materialize(labelled_items, "large-blocks")
    sorted_sets = _sort_words_by_frequency(
        labelled_items, ["block", "label"]
    ).withColumn("at", lit(0))
    candidates = _find_cross_label_candidates(
        _build_probes(sorted_sets), _build_index_entries(sorted_sets), reach=0
    )
    oriented_pairs = candidates.select(
        when(col("label"), col("other_id")).otherwise(col("id")).alias("id"),
        when(col("label"), col("id")).otherwise(col("other_id")).alias("other_id"),
    )
    pairs = _enrich_candidates(oriented_pairs, labelled_items)
    return _filter_similar_pairs(pairs.filter(col("block") == col("other_block")))


def cluster_similar_items(items: DataFrame, reach: int) -> DataFrame:
    """Add ``component``, the ID of each item's connected component in the similarity graph.

    Items must have a unique ``id``, at least two distinct ``words`` and a time ``at``. Two items
    share an edge if they are similar and at most ``reach`` apart in time.

    A large group of near-duplicates has a quadratic number of edges, but a linear number is enough
    to connect it. The first pass therefore indexes only a few representatives of each skewed
    bucket, which merges its near-duplicates. The second pass compares only items in different
    components, which finds every remaining edge that affects the result.
    """
    event_time = col("at")
    sorted_sets = _sort_words_by_frequency(items, ["at"])
    probes = _build_probes(
        sorted_sets.withColumn("block", floor(event_time / (2 * reach)))
    )
    time_blocks = sequence(
        floor((event_time - reach) / (2 * reach)),
        floor((event_time + reach) / (2 * reach)),
    )
    entries = _build_index_entries(
        sorted_sets.withColumn("block", explode(time_blocks))
    )

    capped_entries = materialize(_cap_large_buckets(entries, reach), "word-index")
    candidates = probes.join(
        disable_broadcast(_add_other_prefix(capped_entries)), "key"
    ).filter(_can_be_similar() & (F.abs(event_time - col("other_at")) <= reach))
    clustered = relabel_components(
        items.withColumn("component", col("id")), _cluster_candidates(candidates, items)
    )

    skewed_keys = capped_entries.filter("crowded").select("key")
    if skewed_keys.isEmpty():
        return clustered
    clustered = materialize(clustered, "word-groups")
    labels = clustered.select("id", col("component").alias("label"))
    skewed_inputs = [
        df.join(skewed_keys, "key", "left_semi").join(labels, "id")
        for df in (probes, entries)
    ]
    edge_cols = ("component", "other_component")
    remaining_edges = _filter_similar_pairs(
        _enrich_candidates(
            _find_cross_label_candidates(*skewed_inputs, reach), clustered
        ),
        *edge_cols,
    )
    return relabel_components(
        clustered, connected_components(remaining_edges.select(*edge_cols))
    )


def _sort_words_by_frequency(
    items: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Replace ``words`` with their hashes, sorted by ascending frequency.

    The join stays exact as long as all sets use the same ordering. Hash collisions are safe because
    they can only add candidates.
    """
    tokens = items.select("id", *passthrough_cols, explode("words").alias("word"))
    tokens = tokens.withColumn("word", xxhash64("word"))
    total_tokens = items.agg(F.sum(F.size("words"))).scalar()
    frequent_words = (
        tokens.groupBy("word")
        .count()
        .filter(col("count") * _MAX_RANKED_WORDS > total_tokens)
    )
    sorted_tokens = sort_array(collect_list(struct(coalesce("count", lit(0)), "word")))
    tokens_with_counts = tokens.join(broadcast(frequent_words), "word", "left")
    sorted_sets = tokens_with_counts.groupBy("id", *passthrough_cols).agg(
        sorted_tokens["word"].alias("words")
    )
    return materialize(sorted_sets, "word-sets")


def _build_probes(sorted_sets: DataFrame) -> DataFrame:
    size = F.size("words")
    can_match_short_sets = (
        size * JACCARD_THRESHOLD.numerator
        <= _MAX_PAIR_KEY_SET_SIZE * JACCARD_THRESHOLD.denominator
    )
    return _explode_prefix_keys(
        sorted_sets, JACCARD_THRESHOLD, by_pairs=can_match_short_sets
    )


def _build_index_entries(sorted_sets: DataFrame) -> DataFrame:
    return _explode_prefix_keys(
        sorted_sets, _INDEX_OVERLAP, by_pairs=F.size("words") <= _MAX_PAIR_KEY_SET_SIZE
    )


def _explode_prefix_keys(
    sorted_sets: DataFrame, min_overlap: Fraction, by_pairs: Column
) -> DataFrame:
    """Return one row per set and prefix ``key``.

    The keys cover all matches that contain at least ``min_overlap`` of the set's words. ``room`` is
    an upper bound on the number of shared words, assuming the key's words are the first ones shared.
    """
    size = col("size")
    words = col("words")
    last_pos = col("last")
    first_pos = col("first")
    max_unmatched = (
        size - ceil(size * min_overlap.numerator / min_overlap.denominator)
    ).cast("int")
    sets_with_size = sorted_sets.withColumn("size", F.size(words))
    pair_keys = (
        sets_with_size.filter(by_pairs)
        .withColumn("last", explode(sequence(lit(1), max_unmatched + 1)))
        .withColumn("first", explode(sequence(lit(0), last_pos - 1)))
        .withColumn("key", xxhash64("block", words[first_pos], words[last_pos]))
        .withColumn("room", size - last_pos + 1)
    )
    single_word_keys = (
        sets_with_size.filter(size > _MAX_PAIR_KEY_SET_SIZE)
        .withColumn("last", explode(sequence(lit(0), max_unmatched)))
        .withColumn("key", xxhash64("block", words[last_pos]))
        .withColumn("room", size - last_pos)
    )
    return (
        pair_keys.drop("first")
        .unionByName(single_word_keys)
        .drop("last", "words", "block")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "key"}
    )


def _can_be_similar() -> Column:
    """Return the size and positional filter that prunes pairs unable to meet the threshold."""
    size = col("size")
    other_size = col("other_size")
    max_overlap = least("room", "other_room")
    can_meet_threshold = (
        max_overlap * JACCARD_THRESHOLD.denominator
        >= (size + other_size - max_overlap) * JACCARD_THRESHOLD.numerator
    )
    return (size >= other_size) & can_meet_threshold


def _cap_large_buckets(entries: DataFrame, reach: int) -> DataFrame:
    """Keep small buckets whole and reduce skewed ones to representatives flagged ``crowded``.

    Representatives are chosen per time interval of length ``reach``, so every entry has some within
    range. The rank limit is also applied before the shuffle, so no task receives an entire skewed
    bucket.
    """
    bucket_window = Window.partitionBy("key", "stretch")
    return (
        entries.withColumn("stretch", floor(col("at") / reach))
        .withColumn("place", row_number().over(bucket_window.orderBy("at", "id")))
        .filter(col("place") <= _CROWD_SIZE + 1)
        .withColumn("crowded", count("*").over(bucket_window) > _CROWD_SIZE)
        .filter(~col("crowded") | (col("place") <= _CROWD_DELEGATES))
        .drop("stretch", "place")
    )


def _find_cross_label_candidates(
    probes: DataFrame, entries: DataFrame, reach: int
) -> DataFrame:
    """Return candidate pairs whose ``label`` differs, without enumerating same-label pairs.

    Probes are first joined to one summary row per group of entries with the same key, label, size
    and overlap bound. Only groups that can match are then joined, on each of their non-empty shards.
    This salting spreads a large bucket across tasks.
    """
    entries = _add_other_prefix(entries.withColumn("shard", salt_bucket("id")))
    group_cols = ["key", "other_label", "other_size", "other_room"]
    group_summaries = entries.groupBy(*group_cols).agg(
        F.min("other_at").alias("earliest"),
        F.max("other_at").alias("latest"),
        collect_set("other_shard").alias("shards"),
    )
    event_time = col("at")
    in_time_range = event_time.between(col("earliest") - reach, col("latest") + reach)
    return (
        probes.join(disable_broadcast(group_summaries), "key")
        .filter(
            (col("label") != col("other_label")) & _can_be_similar() & in_time_range
        )
        .withColumn("other_shard", explode("shards"))
        .join(disable_broadcast(entries), [*group_cols, "other_shard"])
        .filter(F.abs(event_time - col("other_at")) <= reach)
    )


def _enrich_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate candidates and join in both items' columns so hash matches can be verified."""
    pairs = candidates.select("id", "other_id").distinct()
    with_left_item = pairs.join(disable_broadcast(items), "id")
    return with_left_item.join(disable_broadcast(_add_other_prefix(items)), "other_id")


def _filter_similar_pairs(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    intersection_size = F.size(array_intersect("words", "other_words"))
    union_size = F.size("words") + F.size("other_words") - col("shared")
    return (
        with_expensive_column(pairs, "shared", intersection_size)
        .filter(
            col("shared") * JACCARD_THRESHOLD.denominator
            >= union_size * JACCARD_THRESHOLD.numerator
        )
        .select(
            "id",
            "other_id",
            *passthrough_cols,
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _cluster_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    canonical_pairs = candidates.filter(col("id") != col("other_id")).select(
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
    )
    edges = _filter_similar_pairs(_enrich_candidates(canonical_pairs, items))
    return connected_components(edges.select("id", "other_id"))
