from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from feedtide.llm import plans
from feedtide.runtime import materialize
from tests.llm import texts
from tests.llm.test_classifiers import TEXT_CORRUPTIONS, insert_insults

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, output_dir, rows, labels):
    documents = texts.with_clashing_columns(texts.documents(spark, rows))
    documents.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return documents


def test_each_filter_stage_removes_only_its_target_documents(spark, tmp_path):
    rng, doc_ids = Random(0), range(400)
    rows = {
        doc_id: texts.generate_text(doc_id, 60 + doc_id % 7 * 300) for doc_id in doc_ids
    }
    low_quality_ids = set(doc_ids[::5])
    toxic_ids = set(doc_ids[1::5])
    rows |= {
        doc_id: rng.choice(TEXT_CORRUPTIONS)(rows[doc_id]) for doc_id in low_quality_ids
    }
    rows |= {doc_id: insert_insults(rows[doc_id], rng) for doc_id in toxic_ids}
    rows |= {400: None, 401: "", 402: rows[2], 403: rows[13] + " Fin."}
    labels = [
        (n, int(n not in low_quality_ids), int(n in toxic_ids)) for n in doc_ids[:300]
    ] + [(400, None, None)]
    documents = write_corpus(spark, tmp_path, [*rows.items(), (3, rows[3])], labels)

    *filters, (_, pack) = corpus_pipeline.STAGES
    filtered_df, expected = documents, set(rows)
    for (name, stage), removed_ids in zip(
        filters, [low_quality_ids | {400, 401}, toxic_ids, {402, 403}], strict=True
    ):
        filtered_df, expected = (
            materialize(stage(spark, filtered_df, str(tmp_path)), name),
            expected - removed_ids,
        )
        assert filtered_df.columns == documents.columns
        assert {
            row.doc_id for row in filtered_df.select("doc_id").collect()
        } == expected
    first_pieces = pack(spark, filtered_df, str(tmp_path)).where("piece = 0").collect()
    assert sorted(row.doc_id for row in first_pieces) == sorted(expected)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def get_holdout_predictions(spark, sample_data, plan):
    scores = plan(spark, f"{sample_data}/sf0.1").toPandas()
    assert scores.score.between(0, 1).all() and 0.15 < scores.held_out.mean() < 0.25
    labels = pq.read_table(f"{sample_data}/sf0.1/labels.parquet").to_pandas()
    return scores[scores.held_out].merge(labels)


def test_quality_accuracy_on_sample_data(spark, sample_data):
    held_out = get_holdout_predictions(spark, sample_data, plans.quality_scores)
    assert (held_out.predicted == held_out.quality).mean() > 0.99


def test_toxicity_accuracy_on_sample_data(spark, sample_data):
    """Some low-quality documents are labelled toxic but no longer contain any abusive terms."""
    held_out = get_holdout_predictions(spark, sample_data, plans.toxicity_scores)
    is_correct = held_out.predicted == held_out.toxic
    assert is_correct[held_out.quality == 1].mean() > 0.99 and is_correct.mean() > 0.98
