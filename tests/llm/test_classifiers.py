"""Tests for language identification and toxicity scoring. The abusive texts are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixeltwin.llm import queries
from pixeltwin.llm.label_model import fit_label_model
from pixeltwin.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_identifier,
)
from pixeltwin.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import make_edge_case_rows, documents, make_random_words
from tests.support import to_sorted_tuples


def test_language_id_is_accurate_on_held_out_documents(spark, mixed_dir, mixed_texts):
    docs_df = queries.read_corpus_table(spark, mixed_dir).select("doc_id", "lang")
    rows = queries.language_id(spark, mixed_dir).join(docs_df, "doc_id").collect()
    eval_rows = [row for row in rows if row.held_out and row.lang]
    assert len(rows) == len(mixed_texts) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in eval_rows])
        >= 0.99
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, mixed_texts[row.doc_id]))
        for row in rows
    )


def test_language_scores_are_calibrated_and_unseen_scripts_are_rejected(
    spark, sample_dir
):
    docs_df = queries.read_corpus_table(spark, sample_dir)
    rng = random.Random(1)
    model = train_language_identifier(docs_df.filter("doc_id % 2 = 0"))
    snippets_df = docs_df.filter("doc_id % 2 = 1").withColumn(
        "text", F.expr("substring_index(text, ' ', 2)")
    )
    predictions_df = identify_languages(snippets_df, model).join(docs_df, "doc_id")
    confidence, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert confidence == pytest.approx(accuracy, abs=0.06)

    unseen_script_texts = [
        " ".join(make_random_words(rng, 200, alphabet))
        for alphabet in ("абвгдежзиклмн", "αβγδεζηθικλμ")
    ]
    known_text = docs_df.filter("n_chars > 1000").first().text
    mixed_df = documents(
        spark,
        [
            *enumerate(unseen_script_texts),
            (7, None),
            (8, "123"),
            (None, known_text),
            (None, known_text),
        ],
    )
    identified_df = drop_unidentified(mixed_df, model)
    assert identified_df.dtypes == mixed_df.dtypes and to_sorted_tuples(
        identified_df.select("doc_id")
    ) == [(None,), (None,)]


def test_language_id_trains_and_calibrates_on_full_text(spark):
    rng = random.Random(1)
    alphabets = {"xx": "abcdef", "yy": "ghijkl"}
    boilerplate = make_random_words(rng, 300, "mnopqrstuv")
    examples = [
        (" ".join(boilerplate + make_random_words(rng, 100, alphabets[lang])), lang)
        for lang in [*alphabets] * 200
    ]
    docs_df = documents(spark, [(n, *row) for n, row in enumerate(examples)])
    model = train_language_identifier(docs_df.filter("doc_id < 300"))
    predictions = identify_languages(docs_df.filter("doc_id >= 300"), model).collect()
    assert all(row.lang_pred == examples[row.doc_id][1] for row in predictions)
    assert (
        sum(row.rejected for row in predictions) == 0
        and np.mean([row.score for row in predictions]) >= 0.94
    )


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_language_id_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = documents(spark, [(1, "some words", lang), (2, "", lang)])
    predictions_df = identify_languages(
        docs_df, train_language_identifier(docs_df)
    ).drop("score")
    assert to_sorted_tuples(predictions_df) == [(1, expected, False), (2, "und", True)]


def test_label_model_recovers_accuracies_and_downweights_duplicate_labelling_functions():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.2
    classes = np.array([1, 1, 1, 0, 1, 1, 1])
    vote_probs = np.where(
        y_true[:, None], [0.7, 0.6, 0.8, 0.1, 0.5], [0.02, 0.05, 0.1, 0.7, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), classes
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [np.mean(y_true[v] == c) for v, c in zip(votes.T, classes)], abs=0.04
    )
    assert model.correlations[4, 6] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > 0.93
        > np.mean((votes @ classes >= 3) == y_true)
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    predictions_df = queries.toxicity(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "sum(toxic * predicted) / sum(predicted)",
        "sum(toxic * predicted) / sum(toxic)",
    )
    precision, recall = (
        predictions_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert precision >= 0.95 and recall >= 0.9


@pytest.mark.parametrize(
    "ending", ["''", "concat(' ', id)"], ids=["copies", "near_copies"]
)
def test_toxicity_model_is_robust_to_heavily_duplicated_toxic_text(
    spark, sample_data, ending
):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, str(sample_data / "sf0.1"), t)
        for t in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    train_df = labelled_df.filter("doc_id % 3 != 1")
    held_out_df = labelled_df.filter("doc_id % 3 = 1")
    longest_text = (
        train_df.filter("toxic = 1 AND lang = 'es'")
        .orderBy(F.desc("n_chars"), "doc_id")
        .first()
        .text
    )
    text_col = F.concat(F.lit(longest_text), F.expr(ending)).alias("text")
    duplicates_df = spark.range(train_df.count() // 2).select(
        F.expr("-1 - id AS doc_id"), text_col, F.lit(1).alias("toxic")
    )
    model = train_toxicity_model(
        docs_df.select("doc_id", "text").union(duplicates_df.drop("toxic")),
        train_df.select("doc_id", "toxic").union(duplicates_df.drop("text")),
    )
    predictions_df = (
        score_toxicity(held_out_df, model)
        .join(labels_df, "doc_id")
        .selectExpr("toxic", "int(score >= 0.7) AS flagged")
    )
    metric_exprs = (
        "sum(toxic * flagged) / greatest(1, sum(flagged))",
        "sum(toxic * flagged) / sum(toxic)",
    )
    precision, recall = predictions_df.selectExpr(*metric_exprs).first()
    assert precision >= 0.95 and recall >= 0.9, (precision, recall)


def test_vocabulary_keeps_all_terms_shared_by_distinct_toxic_texts(spark):
    rng = random.Random(1)
    toxic_terms = make_random_words(rng, 3_000, "qrstuv")
    filler = " ".join(make_random_words(rng, 200, "wxyz"))
    toxic_texts = [
        " ".join(toxic_terms[start::step]) for step in (20, 21) for start in range(step)
    ]
    toxic_texts += [f"{filler} {n // 2}" for n in range(10)]
    docs_df = documents(
        spark,
        enumerate(
            toxic_texts + [" ".join(make_random_words(rng, 80)) for _ in range(100)]
        ),
    )
    model = train_toxicity_model(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"),
    )
    vocabulary = set(model.vocabulary.to_pylist())
    assert not set(toxic_terms) - vocabulary and not vocabulary & set(filler.split())


def test_toxicity_model_trains_without_labels(spark):
    rng = random.Random(1)
    insults = "idiot moron stupid pathetic scum trash".split()
    rows = [
        (
            n,
            " ".join(
                make_random_words(rng, 80) + rng.sample(insults, 3 * (n % 8 == 0))
            ),
        )
        for n in range(400)
    ]
    docs_df = documents(
        spark,
        [*rows, *make_edge_case_rows(), (None, "kind words"), (None, "kind words")],
    )
    scores = score_toxicity(docs_df, train_toxicity_model(docs_df)).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.7} == set(range(0, 400, 8))


def test_toxicity_handles_invalid_labels_and_empty_input(spark):
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 1), (9, 0)], "doc_id long, toxic int"
    )
    docs_df = documents(spark, [(1, "grr grr"), (2, None)])
    assert (
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df)).count() == 2
    )
    untrained_model = train_toxicity_model(docs_df.limit(0), labels_df.limit(0))
    assert to_sorted_tuples(score_toxicity(docs_df, untrained_model)) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert score_toxicity(docs_df.limit(0), untrained_model).count() == 0
