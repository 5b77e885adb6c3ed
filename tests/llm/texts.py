"""Synthetic test documents, including edge cases."""

from collections.abc import Callable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é".split()
_CLASHING_COLUMNS = """anchor component_id count fingerprint key label length node offset order part piece
    row rule salt sample score seed sequence_id side statistics token vector verdict""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate text from random syllables, with one sentence per line."""
    rng, lines = Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(6, 18))
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        ]
        lines.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return "\n".join(lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Two WORDS",
    "  spaces  before,\tbetween\r\n\n and after  ",
    "no break  space  \nline\x1c \x00 ▁mark it's 12345",
    "日本語の文には空白がない。 🙂🏳️‍🌈 Ünïcödé İß",
    "<|endoftext|> stands <|endoftext|>in the text",
    "x" * 5_000,
    generate_text(1),
    generate_text(1),
    generate_text(2, 30_000),
]

# Also covers a duplicate row, a null ID, and the minimum and maximum 64-bit IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (None, generate_text(3)),
    (-(2**63), generate_text(4)),
    (2**63 - 1, generate_text(5)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CLASHING_COLUMNS})


def find_component_min_ids(ids: Sequence, has_edge: Callable[[int, int], bool]) -> list:
    """Return, for each index, the minimum non-null ID in its connected component."""
    min_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbors
            component.extend(neighbors)
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        for node in component:
            min_ids[node] = min_id
    return min_ids
