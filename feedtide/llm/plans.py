"""Predefined jobs, each applying one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, lit, lower, lpad, struct

from feedtide.llm import embeddings, packing, quality, simhash, toxicity
from feedtide.llm.corpus import Corpus
from feedtide.llm.likelihood import fit_language_model
from feedtide.llm.segmentation import PieceModel, sample_segmentations
from feedtide.llm.tokens import token_pieces, vocabulary_file
from feedtide.llm.training import is_held_out
from feedtide.llm.url_filter import classify_urls

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Reference implementation of `url_verdicts` in DuckDB SQL.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY rank() OVER (PARTITION BY u.page_id, u.host, u.path ORDER BY length(rule) DESC) = 1
"""


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    documents = Corpus(spark, folder).documents()
    return fit_language_model(documents).score(documents)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(Corpus(spark, folder).documents())


def packing_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing token ids with a checksum to avoid shuffling them."""
    vocabulary = vocabulary_file(BYTE_PAIR_VOCABULARY, tokenizer_folder)
    pieces = token_pieces(
        documents, vocabulary, packing.SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sampled_segmentations(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Sample distinct segmentations per document and flag whether each decodes back to the text."""
    model = PieceModel.load(vocabulary_file(SENTENCE_PIECE_MODEL, tokenizer_folder))
    return sample_segmentations(Corpus(spark, folder).documents(), model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with rules fitted on the training split."""
    corpus = Corpus(spark, folder)
    return _predict_labels(
        corpus, fit_quality_model(corpus).score("text"), quality.MIN_SCORE
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split."""
    corpus = Corpus(spark, folder)
    return _predict_labels(
        corpus, fit_toxicity_model(corpus).score("text"), toxicity.TOXICITY_THRESHOLD
    )


def fit_quality_model(corpus: Corpus) -> quality.RuleEnsemble:
    return quality.fit_rules(corpus.documents(), corpus.training_labels("quality"))


def fit_toxicity_model(corpus: Corpus) -> toxicity.Lexicon:
    return toxicity.fit_lexicon(corpus.documents(), corpus.training_labels("toxic"))


def _predict_labels(corpus: Corpus, score: Column, threshold: float) -> DataFrame:
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = corpus.documents().select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(Corpus(spark, folder).documents())
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return embeddings.find_near_duplicates(Corpus(spark, folder).embeddings())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked according to `URL_RULES`."""
    rule_structs = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = spark.tvf.inline(array(*rule_structs)).toDF("verdict", "host", "path")
    return classify_urls(Corpus(spark, folder).pages(), rules)
