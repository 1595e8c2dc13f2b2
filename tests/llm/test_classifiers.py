from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import documents, collect_sorted_ids, prose, fetch_sql_rows
from tests.support import create_df, rows_of
from wardflow.llm import linear, quality, queries, toxicity
from wardflow.llm.corpus import read_table

SCORES_SCHEMA = "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"


def create_labelled_docs(spark, examples):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    return docs, create_df(spark, "doc_id long, label int", labels)


@pytest.mark.parametrize(
    ("job", "column", "folds", "fold", "threshold", "least"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.9),
    ],
)
def test_held_out_accuracy_in_both_classes(
    spark, data_root, job, column, folds, fold, threshold, least
):
    sf_dir = str(data_root / "sf0.1")
    result_df = job(spark, sf_dir)
    assert result_df.schema.simpleString() == SCORES_SCHEMA
    rows = result_df.collect()
    true_labels = dict(fetch_sql_rows(sf_dir, f"SELECT doc_id, {column} FROM labels"))
    assert [(len(rows),)] == fetch_sql_rows(sf_dir, "SELECT count(*) FROM documents")
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= least


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_root, tmp_path, job, folds, fold
):
    sf_dir = str(data_root / "sf0.001")
    docs, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out_expr = f"int(crc32(string(doc_id)) % {folds} = {fold})"
    flipped_df = labels_df.withColumns(
        {c: expr(f"{c} ^ {held_out_expr}") for c in ("quality", "toxic")}
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, sf_dir))


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.random((200, 12)) < 0.4
    scales = rng.normal(size=12)
    labels = (features @ scales + rng.normal(size=200) > 0).astype(int)
    weights, bias = quality.fit_linear_svm(
        list(map(np.flatnonzero, features)), labels, scales, 0.1
    )
    design_matrix = np.column_stack([features * scales, np.ones(200)])

    def compute_loss(params):
        margins = (2 * labels - 1) * (design_matrix @ params)
        return params @ params / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(weights / scales, bias)
    perturbed_params = (
        fitted_params + rng.normal(size=(2000, 13)) * rng.random((2000, 1)) * 0.05
    )
    assert compute_loss(fitted_params) <= 1.005 * min(
        map(compute_loss, perturbed_params)
    )


def test_quality_filter_scores_full_text_and_handles_edge_cases(spark):
    def make_low_quality_text(seed, num_words):
        return prose(seed, num_words).upper().replace(" ", "!! ")

    examples = [
        (make_text(n, 5 + n), int(make_text is prose))
        for n in range(60)
        for make_text in (prose, make_low_quality_text)
    ]
    classifier = quality.fit_quality(
        *create_labelled_docs(spark, [*examples, (None, 1), ("unlabelled", None)])
    )
    rows = [
        (1, prose(100, 40)),
        (1, prose(100, 40)),
        (None, prose(101, 40)),
        (2, make_low_quality_text(102, 40)),
    ]
    rows += [
        (3, prose(103, 300_000)),
        (4, f"{prose(104, 50)} {make_low_quality_text(105, 300_000)}"),
    ]
    docs = documents(spark, rows)
    filtered_df = quality.filter_by_quality(docs, classifier)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_ids(filtered_df) == [
        1,
        1,
        3,
        None,
    ]
    blank_rows = classifier.score(
        documents(spark, [(1, None), (2, ""), (3, " ")]), 0.7
    ).collect()
    assert len({row.score for row in blank_rows}) == 1 and 0 <= blank_rows[0].score <= 1


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
@pytest.mark.parametrize(("count", "expected"), [(0, 0.5), (8, 0.9)])
def test_fit_handles_empty_or_single_class_labels(spark, fit, count, expected):
    docs, labels_df = create_labelled_docs(
        spark, [(prose(n, 20), 1) for n in range(count)]
    )
    classifier = fit(docs, labels_df)
    assert classifier.score(docs, 0.5).count() == count
    assert classifier.probabilities(pa.array(["any text"])) == pytest.approx(
        expected, abs=0.05
    )


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    examples = (
        [("copy", 1)] * 50 + [(f"{n:04}", n % 2) for n in range(50)] + [("wrong", 7)]
    )
    docs, labels_df = create_labelled_docs(spark, examples)
    assert (
        linear.sample_labelled_texts(docs, labels_df, linear.SampleLimits()).count()
        == 51
    )
    assert (
        linear.sample_labelled_texts(
            docs, labels_df, linear.SampleLimits(rows=9)
        ).count()
        == 9
    )
    assert (
        linear.sample_labelled_texts(
            docs, labels_df, linear.SampleLimits(bytes=21)
        ).count()
        == 5
    )


def test_swapping_changes_only_identity_terms():
    swapper = toxicity.IdentitySwapper(["people men women"])
    assert list(swapper.pairs("Women mention it! No term here.")) == [
        ("women mention it", "people mention it", 0.5),
        ("women mention it", "men mention it", 0.5),
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # Synthetic, deliberately biased data: two identity groups appear only in toxic examples.
    rng = Random(1)
    insults = ["vile", "idiotic", "worthless"]
    examples = [(f"{prose(n, 12)}.", 0) for n in range(400)]
    for n in range(400, 520):
        identity_term = rng.choice(["gay", "muslim"])
        insult = rng.choice(insults)
        examples.append(
            (f"{prose(n, 6)}. {identity_term} {prose(-n - 999, 3)} {insult}.", 1)
        )
    docs, labels_df = create_labelled_docs(spark, [*examples, (None, 0)])
    neutral_texts = pa.array(["My gay friend bakes.", "A Muslim doctor helped."])
    assert (
        min(
            toxicity.fit_toxicity(docs, labels_df, pairing=0).probabilities(
                neutral_texts
            )
        )
        > 0.5
    )

    paired_classifier = toxicity.fit_toxicity(docs, labels_df)
    assert max(paired_classifier.probabilities(neutral_texts)) < 0.1
    rows = [(1, "Worthless!"), (1, "Worthless!"), (None, "vile"), (2, None), (3, "")]
    rows += [(4, prose(7, 300_000) + " that gay one is vile")]
    scored_df = paired_classifier.score(
        documents(spark, rows), toxicity.TOXICITY_THRESHOLD
    )
    assert scored_df.count() == 6 and collect_sorted_ids(
        scored_df.where("predicted = 1")
    ) == [1, 1, 4, None]
