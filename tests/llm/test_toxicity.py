"""Test the toxicity classifier's held-out accuracy and the effect of its counterfactual penalty.

The toxic examples are synthetic and deliberately target one group so that the labels are biased.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazledger.llm import queries
from hazledger.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    score_documents,
    train_classifier,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows

GROUPS = ("martians venusians lunarians",)


def labels(spark, rows):
    return make_df(spark, rows, doc_id="bigint", toxic="bigint")


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_abuse(spark):
    rng = random.Random(1)
    filler = (
        "the town market met on monday and talked about rain trains bread music".split()
    )
    examples = [
        (
            f"{rng.choice(['martians'] * 4 + ['they'])} are {rng.choice(['vile', 'dreadful'])}",
            1,
        )
        for _ in range(150)
    ]
    examples += [
        (
            f"{rng.choice(['venusians', 'lunarians', 'they'])} are {rng.choice(filler)}",
            0,
        )
        for _ in range(450)
    ]
    docs = documents(
        spark,
        [
            (n, f"{' '.join(rng.sample(filler, 4))}. {text}")
            for n, (text, _) in enumerate(examples)
        ],
    )
    labels_df = labels(spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)])
    test_texts = pa.array(
        [
            f"{group} are {word}"
            for word in ("welcome", "vile")
            for group in ("Martians", "Venusians")
        ]
    )

    baseline = train_classifier(
        docs, labels_df, TrainingConfig(counterfactual_weight=0)
    ).scores(test_texts)
    debiased = train_classifier(
        docs, labels_df, TrainingConfig(identity_terms=GROUPS)
    ).scores(test_texts)
    assert baseline[0] > 0.5 and baseline[1] < 0.1
    assert (
        max(debiased[:2]) < 0.1
        and min(debiased[2:]) > 0.9
        and abs(debiased[0] - debiased[1]) < 0.01
    )


def test_only_whole_word_identity_terms_are_swapped():
    pairs = set(
        generate_counterfactuals(
            "No one here. Two Martians, no exmartians! Bye", GROUPS, swaps=2
        )
    )
    assert pairs == {
        (" two martians, no exmartians", f" two {term}, no exmartians")
        for term in ("venusians", "lunarians")
    }


def test_every_row_is_scored_with_edge_case_documents_and_labels(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (20, "vile " * 30)])
    model = train_classifier(
        docs,
        labels(
            spark,
            [(20, 1), (20, 0), (1, 1), (7, 0), (9, 0), (4, None), (None, 1), (99, 1)],
        ),
    )
    scores = score_documents(docs, model).collect()
    assert_rows_equal([row[:1] for row in scores], docs.select("doc_id"))
    score_by_id = dict(scores)
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and score_by_id[1] == score_by_id[2] == score_by_id[3] < score_by_id[20]
    )


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 0), (2, 1)], 1 / 2)],
)
def test_uninformative_training_data_gives_constant_score(spark, known, score):
    docs = documents(spark, [(1, None), (2, "?"), (3, "Women and men")])
    scores = score_documents(
        docs, train_classifier(docs, labels(spark, known))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([score] * 3, abs=1e-3)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        score_documents(docs, train_classifier(docs, labels(spark, [(1, 1)]))).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    true_labels = dict(
        read_sample_rows(large_sample_dir, "labels", ["doc_id", "toxic"])
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")

    held_out_rows = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    predicted, toxic = np.array(
        [(row.predicted, true_labels[row.doc_id]) for row in held_out_rows], bool
    ).T
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.95
