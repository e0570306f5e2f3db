"""Identify languages with averaged embeddings of hashed character n-grams and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is trained on a
bounded sample. Inference uses every word of every text and runs in the tasks that read them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixeltwin.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from pixeltwin.llm.texts import (
    Words,
    iter_chunk_bounds,
    iter_chunks,
    select_id_and_text,
    sanitize_text,
)
from pixeltwin.operators.relational import aggregate
from pixeltwin.runtime import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4, 5)
BUCKET_BITS = 18
MAX_LANGUAGES = 1_000

_BATCH_SIZE = 32
_MIN_STEPS = 1_500
_WINDOWS_PER_CHUNK = 2_048
_CALIBRATION_FRACTION = 0.2
# Fraction of training windows replaced by random n-grams with a uniform target, to reduce overconfidence.
_NOISE_FRACTION = 0.1


def _hash_char_ngrams(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each n-gram size, the source string index and hash bucket of every n-gram.

    Hashing is case-insensitive. Non-letters are treated as word boundaries, and n-grams never cross them.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(strings), r"[^\p{L}\p{M}]+", " ")
    joined = f" {' '.join(letters.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    string_indices = owners(lengths_to_offsets(pc.utf8_length(letters).to_numpy() + 1))
    is_letter = code_points != ord(" ")
    hashes, valid = mix64(code_points), None
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = mix64(hashes[:-1] ^ code_points[size - 1 :])
        valid = (
            is_letter[:-1] | is_letter[1:]
            if valid is None
            else valid[:-1] & is_letter[size - 2 : -1]
        )
        if size in NGRAM_SIZES:
            positions = np.flatnonzero(valid)
            yield string_indices[positions], (
                hashes[positions] >> np.uint64(64 - BUCKET_BITS)
            ).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class LanguageIdentifier(NamedTuple):
    """A trained model. ``embeddings`` has one row per dimension, and ``output`` is already temperature-scaled."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float

    def _logits(self, texts: pa.Array) -> np.ndarray:
        words = Words.split(texts)
        n_words, rows = len(words.vocabulary), words.rows
        word_sums = np.zeros((len(self.embeddings) + 1, n_words))
        for word_ids, buckets in _hash_char_ngrams(words.vocabulary):
            word_sums[-1] += np.bincount(word_ids, minlength=n_words)
            for sums, dimension in zip(word_sums, self.embeddings):
                sums += np.bincount(word_ids, dimension[buckets], n_words)
        text_sums = np.stack(
            [np.bincount(rows, sums[words.ids], len(texts)) for sums in word_sums],
            axis=1,
        )
        return text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1) @ self.output

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(texts):
            probabilities = _softmax(
                np.concatenate(
                    [
                        self._logits(texts.slice(*span))
                        for span in iter_chunk_bounds(texts)
                    ]
                )
            )
            label_ids = np.where(has_letter, probabilities.argmax(axis=1), label_ids)
            scores = np.where(has_letter, probabilities.max(axis=1), scores)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        rejected = ~has_letter | (scores < self.threshold)
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["lang_pred", "score", "rejected"]
        )

    def prediction(self, text: Column | str) -> Column:
        """Return a struct column ``(lang_pred, score, rejected)``, where the score is a calibrated probability.

        Texts that are null or contain no letters are labelled ``und`` with score 0 and rejected. All others get the
        most likely language, and are rejected if the score is below the threshold. A model trained without labelled
        text always predicts ``und``, and rejects only texts without letters.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return self._predict(texts)

        return F.arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
            sanitize_text(text)
        )


def _text_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram buckets of the texts in word order, and each text's offset into that array."""
    words = Words.split(texts)
    word_ids, buckets = map(np.concatenate, zip(*_hash_char_ngrams(words.vocabulary)))
    ngram_counts = np.bincount(word_ids, minlength=len(words.vocabulary))
    indices = concat_ranges(
        lengths_to_offsets(ngram_counts)[words.ids], ngram_counts[words.ids]
    )
    return (
        buckets[np.argsort(word_ids, kind="stable")][indices],
        lengths_to_offsets(ngram_counts[words.ids])[words.offsets],
    )


def _windows(
    sample: DataFrame, batches: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return one matrix per mini-batch, holding a random window of n-gram buckets for each of its rows.

    Windows range from about one word's n-grams to a few hundred, and can start anywhere in the text. They are
    extracted on the executors, so no text is collected to the driver.
    """
    rows = batches.ravel()
    start_fractions = rng.random(batches.size)
    widths = np.repeat(
        np.rint(2 ** rng.uniform(4, 8, len(batches))).astype(np.int64), _BATCH_SIZE
    )

    def extract_windows(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(text_batches, 1 << 19):
            buckets, offsets = _text_ngram_buckets(chunk["text"])
            local_rows = pc.index_in(rows, chunk["row"]).fill_null(-1).to_numpy()
            slots = np.flatnonzero(local_rows >= 0)
            lengths = np.diff(offsets)
            window_offsets = lengths_to_offsets(widths[slots])
            positions = concat_ranges(
                (start_fractions[slots] * lengths[local_rows[slots]]).astype(np.int64),
                widths[slots],
            )
            source_rows = local_rows[slots][owners(window_offsets)]
            windows = to_list_array(
                buckets[offsets[source_rows] + positions % lengths[source_rows]],
                window_offsets,
            )
            yield pa.record_batch({"slot": slots, "window": windows})

    offsets = lengths_to_offsets(widths)
    buckets = np.empty(offsets[-1], np.int32)
    for result in (
        sample.mapInArrow(extract_windows, "slot long, window array<int>")
        .toArrow()
        .to_batches(_WINDOWS_PER_CHUNK)
    ):
        slots = result["slot"].to_numpy()
        buckets[concat_ranges(offsets[slots], widths[slots])] = (
            result["window"].flatten().to_numpy()
        )
    return [
        batch.reshape(_BATCH_SIZE, -1)
        for batch in np.split(buckets, offsets[_BATCH_SIZE:-1:_BATCH_SIZE])
    ]


def _full_text_logits(
    sample: DataFrame, rows: np.ndarray, model: LanguageIdentifier
) -> np.ndarray:
    """Return the full-text logits of the given sample rows, in ascending row order."""

    def compute_logits(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(text_batches):
            logits = to_list_array(
                model._logits(chunk["text"]).ravel(),
                np.arange(len(chunk) + 1) * len(model.languages),
            )
            yield pa.record_batch({"row": chunk["row"], "logits": logits})

    selected = sample.join(
        F.broadcast(sample.sparkSession.createDataFrame(pa.table({"row": rows}))), "row"
    )
    result = (
        selected.mapInArrow(compute_logits, "row long, logits array<double>")
        .toArrow()
        .sort_by("row")
    )
    return result["logits"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _train_sgd(
    sample: DataFrame,
    rows: np.ndarray,
    targets: np.ndarray,
    dimensions: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by stochastic gradient descent, with a learning rate that decays linearly to zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, targets.shape[1])).astype(
        np.float32
    )
    batches = rng.choice(rows, (steps, _BATCH_SIZE))
    lr_schedule = np.linspace(1, 0, steps, endpoint=False, dtype=np.float32)
    for lr, batch, windows in zip(lr_schedule, batches, _windows(sample, batches, rng)):
        batch_targets = targets[batch]
        is_noise = rng.random(_BATCH_SIZE) < _NOISE_FRACTION
        windows[is_noise] = rng.integers(len(embeddings), size=windows[is_noise].shape)
        batch_targets[is_noise] = 1 / targets.shape[1]
        hidden = embeddings[windows].mean(axis=1)
        errors = lr * (batch_targets - _softmax(hidden @ output))
        flat_indices = windows[:, :, None] * dimensions + np.arange(dimensions)
        updates = np.broadcast_to(
            (errors @ output.T / windows.shape[1])[:, None], flat_indices.shape
        )
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output += hidden.T @ errors / _BATCH_SIZE
    return embeddings, output


def _calibrate(
    logits: np.ndarray, label_ids: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that minimises log loss, and the lowest threshold that reaches the target precision.

    The threshold is at least 0.5, so a language less likely than all the others combined is always rejected.
    """
    rows, temperatures = np.arange(len(label_ids)), np.geomspace(0.5, 4, 25)
    # Words common to all languages dilute full-text logits, so lower temperatures may be needed. If every prediction is
    # correct the loss has no minimum, so cap confidence at what the sample size supports (Laplace's rule of succession).
    max_confidence = (len(label_ids) + 1) / (len(label_ids) + 2)
    low_temperatures = [
        t
        for t in temperatures[:-1] / 8
        if _softmax(logits / t).max(axis=1).mean() <= max_confidence
    ]
    temperatures = [*low_temperatures, *temperatures]
    losses = [
        -np.log(_softmax(logits / temperature)[rows, label_ids] + 1e-12).mean()
        for temperature in temperatures
    ]
    temperature = float(temperatures[np.argmin(losses)])
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores)
    valid_cutoffs = np.flatnonzero(
        np.cumsum((logits.argmax(axis=1) == label_ids)[order]) >= precision * (rows + 1)
    )
    needs_cutoff = len(valid_cutoffs) and valid_cutoffs[-1] + 1 < len(label_ids)
    return temperature, max(
        0.5, float(scores[order[valid_cutoffs[-1]]]) if needs_cutoff else 0
    )


def _balanced_sample(
    labelled: DataFrame, max_examples: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return a deduplicated sample of full texts as ``(row, text)``, and the language label of each row.

    Languages are balanced where there are enough examples. Sampling is by text hash, so it does not depend on ids.
    """
    lang_counts = (
        aggregate(labelled, ["lang"], "count(*) AS n")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"more than {MAX_LANGUAGES} languages; is this the right column?"
        )
    hash_expr = f"pmod(xxhash64(text, {seed}), {1 << 40})"
    sampled = labelled.join(
        F.broadcast(labelled.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sampled = sampled.filter(
        f"{hash_expr} / {1 << 40} * n < {max_examples / max(1, len(lang_counts))}"
    )
    sampled = sampled.filter(F.col("text").rlike(r"\p{L}")).selectExpr(
        "xxhash64(text) AS key", "lang", "text"
    )
    sampled = materialize(sampled.dropDuplicates(["key", "lang"])).rows
    selected = (
        sampled.select("key", "lang")
        .orderBy("key", "lang")
        .limit(max_examples)
        .toArrow()
    )
    numbered = labelled.sparkSession.createDataFrame(
        selected.append_column("row", [np.arange(len(selected))])
    )
    return (
        sampled.join(F.broadcast(numbered), ["key", "lang"]).select("row", "text"),
        selected["lang"].to_pylist(),
    )


def train_language_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 12_000,
    dimensions: int = 16,
    epochs: int = 10,
    precision: float = 0.95,
    seed: int = 1,
) -> LanguageIdentifier:
    """Train a model on the rows whose language is not null.

    At most ``max_examples`` full texts are sampled, and training windows are drawn from anywhere in them. A fifth
    of the texts are held out to calibrate the scores, and to set the rejection threshold so that accepted
    predictions on full texts reach the given ``precision``.
    """
    labelled = docs.select(
        sanitize_text(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    sample, labels = _balanced_sample(
        labelled.filter("lang IS NOT NULL"), max_examples, seed
    )
    if not labels:
        return LanguageIdentifier((), np.zeros((0, 0)), np.zeros((0, 0)), 0.0)
    languages, first_indices, label_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    rng = np.random.default_rng(seed)
    is_held_out = rng.random(len(label_ids)) < _CALIBRATION_FRACTION
    is_held_out[first_indices] = False

    targets = np.eye(len(languages), dtype=np.float32)[label_ids]
    steps = max(_MIN_STEPS, epochs * len(label_ids) // _BATCH_SIZE)
    embeddings, output = _train_sgd(
        sample, np.flatnonzero(~is_held_out), targets, dimensions, steps, rng
    )

    # The output layer's rank is at most the number of languages. Project onto its basis to ship a smaller model to tasks.
    basis, output = np.linalg.qr(output)
    model = LanguageIdentifier(
        tuple(languages.tolist()), (embeddings @ basis).T.copy(), output, 0.5
    )
    if not is_held_out.any():
        return model
    logits = _full_text_logits(sample, np.flatnonzero(is_held_out), model)
    temperature, threshold = _calibrate(logits, label_ids[is_held_out], precision)
    return model._replace(output=output / temperature, threshold=threshold)


def identify_languages(
    docs: DataFrame,
    model: LanguageIdentifier,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` for every row; see ``LanguageIdentifier.prediction``."""
    predicted = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", model.prediction("text").alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that the model rejects, preserving all columns."""
    return docs.filter(~model.prediction(text_col).rejected)
