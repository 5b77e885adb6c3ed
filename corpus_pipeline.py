"""Build packed training sequences: quality and toxicity filtering, deduplication, packing.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one. Both classifiers are trained on the labelled
documents in the corpus folder, so upstream filtering does not affect them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedtide.llm import plans, quality, simhash, toxicity
from feedtide.llm.corpus import Corpus
from feedtide.runtime import materialize
from feedtide.session import get_submit_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the minimum quality score, including those with null or blank text."""
    quality_model = plans.fit_quality_model(Corpus(spark, sf_dir))
    return docs.filter(quality_model.score("text") >= quality.MIN_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity lexicon. Null and blank texts are not toxic."""
    toxicity_model = plans.fit_toxicity_model(Corpus(spark, sf_dir))
    return docs.filter(toxicity_model.score("text") < toxicity.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in the packed sequences.

    A null text yields only the end-of-document token id.
    """
    return plans.packing_layout(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result to shared scratch space."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_submit_session("corpus pipeline"), options.corpus).write.parquet(
        options.output
    )
