from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, replace_random_words, collect_sorted_ids, prose
from tests.support import create_df
from wardflow.sources.scratch import materialize

BENCHMARK_ITEM = prose(500, 30)


def make_low_quality_text(seed):
    return prose(seed, 60).replace(" ", "### ")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus: IDs 0-39 are clean, 40-79 are low quality and 100+ exercise later stages."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, prose(n, 100) if n < 40 else make_low_quality_text(n)) for n in range(80)
    ]
    rows += [(100, prose(1, 100)), (101, replace_random_words(prose(2, 100), 1, 1))]
    rows += [(103, None), (104, ""), (3, prose(3, 100)), (None, prose(91, 100))]
    rows += [(102, f"{prose(90, 70)} {BENCHMARK_ITEM}"), (105, prose(92, 50_000))]
    labels = [(n, int(n < 40)) for n in range(80)] + [(104, 0), (None, 1), (100, None)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_filter_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").where("text != ''")
    dropped_ids_by_stage = [set(range(40, 80)), {100}, {101}, {102}]
    for (_, stage), expected in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(filtered_df.collect()) <= set(docs_df.collect())
        assert (
            set(collect_sorted_ids(docs_df)) - set(collect_sorted_ids(filtered_df))
            == expected
        )
        docs_df = filtered_df


def test_end_to_end_run_packs_remaining_documents(spark, folder):
    first_chunks_df = corpus_pipeline.run(spark, folder).where("piece = 0")
    assert collect_sorted_ids(first_chunks_df) == [*range(40), 105, None]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [4]),
        ("exact_dedup", [3, 4]),
        ("ngram_jaccard_join", [1, 2, 3, 4]),
        ("benchmark_decontamination", [1, 2, 3, 4]),
        ("best_fit_packing", [1, 2, 3, 4]),
    ],
)
def test_stage_handles_null_and_empty_text(spark, folder, name, kept):
    # The labelled documents provide training data for the classifier.
    training_rows = [
        (n, prose(n, 100) if n < 40 else make_low_quality_text(n)) for n in range(80)
    ] + [(104, "")]
    edge_case_rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, prose(77, 100))]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, documents(spark, training_rows + edge_case_rows), folder
    )
    assert (
        sorted(-doc_id for doc_id in collect_sorted_ids(result_df) if doc_id < 0)
        == kept
    )


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
)
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).isEmpty()
