"""Score toxicity using weak supervision (Ratner et al., "Data Programming", 2016).

Labelling functions (voters) based on built-in lexicons, lexicons induced from any known labels, and patterns vote on
every document. A generative label model estimates each voter's reliability from those votes. A logistic regression is
then trained on the posterior labels, using additional features to generalise beyond the votes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.llm import toxicity_voters as voters
from pixeltwin.llm.label_model import LabelModel, fit_label_model
from pixeltwin.llm.near_dedup import find_near_duplicate_clusters
from pixeltwin.llm.sieve import BloomFilter
from pixeltwin.llm.texts import iter_chunks, select_id_and_text
from pixeltwin.llm.toxicity_voters import PROFILE_SCHEMA, VOTERS, Profiles
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import lookup
from pixeltwin.runtime import materialize

# A term must be this many times more prevalent in toxic texts than in clean ones to count as a toxicity signal.
MIN_ENRICHMENT = 12

# It must also occur in several toxic texts: with only one, abusive terms are indistinguishable from other rare words.
MIN_TOXIC_TEXTS = 2

# Longer runs of letters are not real words, so only the stems inside them are worth keeping.
_MAX_TERM_LENGTH = 40
_GRADIENT_STEPS = 400
_VOTE_PENALTY, _TERM_PENALTY = 0.3, 5.0


def _build_sparse_features(
    profiles: Profiles, lexicons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a COO feature matrix as ``(rows, columns, values)``: one column per term, then the summary features."""
    hits = profiles.hits(lexicons >= 0)
    density = hits / np.maximum(profiles.n_words, 1) / voters.DENSE
    summaries = np.column_stack(
        [
            voters.votes(profiles, lexicons),
            np.log1p(hits),
            -np.expm1(-density),
            np.ones(len(hits)),
        ]
    )
    rows, columns = np.nonzero(summaries)
    values = np.concatenate([-np.expm1(-profiles.densities), summaries[rows, columns]])
    return (
        np.concatenate([profiles.rows, rows]),
        np.concatenate([profiles.terms, columns + len(lexicons)]),
        values,
    )


def _predict_probabilities(
    features: tuple[np.ndarray, ...], weights: np.ndarray
) -> np.ndarray:
    rows, columns, values = features
    return (1 + np.tanh(np.bincount(rows, values * weights[columns]) / 2)) / 2


def _fit_classifier(
    features: tuple[np.ndarray, ...], targets: np.ndarray, n_terms: int
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft targets by preconditioned Nesterov gradient descent."""
    rows, columns, values = features
    penalties = np.concatenate(
        [np.full(n_terms, _TERM_PENALTY), np.full(len(VOTERS) + 3, _VOTE_PENALTY)]
    )
    # A diagonal upper bound on the Hessian, so gradient steps never overshoot.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], len(penalties))
        / 4
        + penalties
    )
    weights = lookahead = np.zeros(len(penalties))
    for step in range(_GRADIENT_STEPS):
        errors = _predict_probabilities(features, lookahead) - targets
        updated = (
            lookahead
            - (
                np.bincount(columns, values * errors[rows], len(penalties))
                + penalties * lookahead
            )
            / curvature
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


class ToxicityModel(NamedTuple):
    """A fitted model: the vocabulary, each term's lexicon index (-1 if none), the label model and classifier weights."""

    vocabulary: pa.Array
    lexicons: np.ndarray
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _predict_probabilities(
            _build_sparse_features(
                Profiles.of_texts(texts, self.vocabulary), self.lexicons
            ),
            self.weights,
        )


def _with_canonical_examples(labelled: DataFrame) -> DataFrame:
    """Return ``(draw, label, original)``, where ``draw`` is the text hash.

    ``original`` is the canonical (smallest) hash among near-duplicates with the same label.
    """
    clusters = find_near_duplicate_clusters(labelled, "draw").selectExpr(
        "doc_id AS draw", "class_id"
    )
    members, n_members = materialize(
        labelled.select("draw", "label").join(clusters, "draw")
    )
    canonical = aggregate(members, ["class_id", "label"], "min(draw) AS original")
    return materialize(
        lookup(members, canonical, ["class_id", "label"], largest=n_members).drop(
            "class_id"
        )
    ).rows


def _sample_examples(canonical: DataFrame, max_per_class: int) -> DataFrame:
    """Return ``(draw, label, weight)`` for up to ``max_per_class`` texts per label. Clean texts get negative weights."""
    toxic, clean = (
        canonical.filter(f"label = {label}")
        .select("draw", "label")
        .orderBy(F.xxhash64("draw"))
        .limit(max_per_class)
        for label in (1, 0)
    )
    toxic, clean = toxic.toArrow(), clean.toArrow()
    weights = np.repeat(
        [1, -MIN_ENRICHMENT * len(toxic) / max(1, len(clean))], [len(toxic), len(clean)]
    )
    return canonical.sparkSession.createDataFrame(
        pa.concat_tables([toxic, clean]).append_column("weight", [weights])
    )


def _build_vocabulary(examples: DataFrame) -> pa.Array:
    """Return the built-in lexicon terms, plus every term that recurs and is enriched in the toxic examples."""

    def compute_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            voters.term_presence(chunk["text"], chunk["weight"].to_numpy())
            for chunk in iter_chunks(batches)
        )

    terms = examples.mapInArrow(
        compute_presence, "term string, presence double, n_toxic long"
    )
    terms = terms.filter(f"length(term) <= {_MAX_TERM_LENGTH}")
    terms = aggregate(
        terms,
        ["term"],
        "round(sum(presence), 6) AS presence",
        "sum(n_toxic) AS n_toxic",
    )
    enriched = (
        terms.filter(f"presence > 0 AND n_toxic >= {MIN_TOXIC_TEXTS}")
        .select("term")
        .toArrow()["term"]
        .to_pylist()
    )
    return pa.array(sorted({*enriched, *" ".join(voters.LEXICONS.values()).split()}))


def _fit_label_model_from_profiles(
    profiles: DataFrame, lexicons: np.ndarray
) -> LabelModel:
    """Fit the label model to counts per ``(votes, label)`` combination. The voter count bounds the rows collected."""
    bit_masks = 1 << np.arange(len(VOTERS))

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = voters.votes(Profiles.of_table(pa.table(batch)), lexicons)
            yield pa.record_batch({"votes": votes @ bit_masks, "label": batch["label"]})

    vote_counts = aggregate(
        profiles.mapInArrow(encode_votes, "votes long, label double"),
        ["votes", "label"],
        "count(*) AS n",
    )
    vote_counts = vote_counts.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    packed_votes, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    return fit_label_model(
        packed_votes[:, None] & bit_masks > 0,
        counts,
        labels,
        np.array(list(VOTERS.values())),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train a model on ``docs``. Optional ``labels``, keyed by ``id_col``, mark documents as toxic (1) or clean (0).

    Exact and near-duplicates with the same label count as one document throughout. The label model is fitted to the
    votes on all documents. Lexicons are induced from at most ``max_examples`` labelled documents, half from each
    class, and the classifier is fitted on at most ``max_examples`` documents with posterior labels. Both use every
    term that is enriched in several toxic examples, with no cap on vocabulary size. Null labels and null ids are
    ignored, and an id with conflicting labels is treated as toxic.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "draw", F.xxhash64("text")
    )
    if labels is None:
        labels = docs.sparkSession.range(0).select(
            F.col("id").alias(id_col), F.lit(0).alias(label_col)
        )
    doc_labels = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.col(label_col).cast("int") > 0).alias("toxic"),
    )
    doc_labels = materialize(
        aggregate(doc_labels.dropna(), ["doc_id"], "double(max(toxic)) AS label")
    ).rows
    labelled = lookup(
        BloomFilter(doc_labels, "doc_id").possible(texts), doc_labels, ["doc_id"]
    )
    labelled = materialize(
        labelled.drop("doc_id").dropDuplicates(["draw", "label"])
    ).rows
    cluster_members = _with_canonical_examples(labelled)
    examples = F.broadcast(
        _sample_examples(cluster_members.filter("draw = original"), max_examples // 2)
    )
    vocabulary = _build_vocabulary(labelled.join(examples, ["draw", "label"]))

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            key_columns = {name: chunk[name] for name in ("doc_id", "draw")}
            yield pa.record_batch(
                key_columns | Profiles.of_texts(chunk["text"], vocabulary).columns()
            )

    profiles, n_rows = materialize(
        texts.mapInArrow(build_profiles, f"doc_id long, draw long, {PROFILE_SCHEMA}")
    )

    def collect_sample(df: DataFrame, extra_key: str) -> pa.Table:
        """Collect up to ``max_examples`` rows, deduplicated by text hash and ``extra_key``."""
        return (
            df.drop("doc_id")
            .dropDuplicates(["draw", extra_key])
            .orderBy("draw", extra_key)
            .limit(max_examples)
            .toArrow()
        )

    lexicon_sample = collect_sample(profiles.join(examples, "draw"), "weight")
    lexicons = voters.induce_lexicons(
        vocabulary.to_pylist(),
        Profiles.of_table(lexicon_sample),
        lexicon_sample["weight"].to_numpy(),
    )
    profiles = lookup(profiles, doc_labels, ["doc_id"], "left", n_rows)
    canonical = profiles.filter("label IS NOT NULL").dropDuplicates(["draw", "label"])
    canonical = canonical.join(
        cluster_members.filter("draw = original"), ["draw", "label"], "left_semi"
    )
    profiles = profiles.filter("label IS NULL").unionByName(canonical)
    label_model = _fit_label_model_from_profiles(profiles, lexicons)

    training = collect_sample(profiles, "label")
    known_labels = training["label"].to_numpy()
    training = Profiles.of_table(training)
    posterior = np.where(
        np.isnan(known_labels),
        label_model.posterior(voters.votes(training, lexicons)),
        known_labels,
    )
    weights = _fit_classifier(
        _build_sparse_features(training, lexicons), posterior, len(lexicons)
    )
    return ToxicityModel(vocabulary, lexicons, label_model, weights)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, without a shuffle.

    Scores range from 0 to 1 and depend only on the document's full text. Null and empty texts score the same as any
    text with no toxicity signals. A model trained on an empty corpus scores every document 0.5.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        score_batches, "doc_id long, score double"
    )
