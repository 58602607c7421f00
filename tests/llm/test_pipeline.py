from collections import Counter

import corpus_pipeline
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import map_jobs
from parcelmood.scratch import materialize
from parcelmood.sources.tables import read_table
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, create_documents_df


def test_each_stage_transforms_previous_stage_output(spark, small_tables):
    df = read_table(spark, small_tables, "documents")
    input_dtypes = df.dtypes
    results = [df.toArrow().to_pandas()]
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, small_tables))
        results.append(df.toArrow().to_pandas())
    raw, non_toxic, exact_deduped, near_deduped, mixed, pieces = results

    labels = read_table(spark, small_tables, "labels").toArrow().to_pandas()
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.97 and retention_by_label[1] < 0.15
    assert sorted(exact_deduped.doc_id) == sorted(
        non_toxic.groupby("text").doc_id.max()
    )
    assert set(mixed.doc_id) < set(near_deduped.doc_id) < set(exact_deduped.doc_id)
    assert (
        set(mixed.doc_id.value_counts()) <= {1, 2, 3}
        and mixed.doc_id.duplicated().any()
    )
    assert len(mixed.merge(raw)) == len(mixed)
    assert Counter(pieces.query("piece == 0").doc_id) == Counter(mixed.doc_id)
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 2000


def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path):
    def count_packed_documents(rows):
        tables_dir = f"{tmp_path}/{len(rows)}"
        create_documents_df(spark, rows).write.parquet(
            f"{tables_dir}/documents.parquet"
        )
        labels_df = create_local_frame(
            spark, [(4, 0), (None, 1), (5, None)], "doc_id long, toxic int"
        )
        labels_df.write.parquet(f"{tables_dir}/labels.parquet")
        return Counter(
            row.doc_id
            for row in corpus_pipeline.run(spark, tables_dir)
            .where("piece = 0")
            .collect()
        )

    edge_case_counts, empty_counts = map_jobs(
        spark, count_packed_documents, [EDGE_CASE_DOCUMENTS, []]
    )
    # The long document belongs to the only source below the epoch cap and is sampled at most once.
    assert edge_case_counts.pop(8, 0) <= 1
    # Two dissimilar texts share doc_id 11.
    assert edge_case_counts == dict.fromkeys([None, 4, 5, 6, 10, 2**63 - 1], 3) | {
        11: 6
    }
    assert not empty_counts
