import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pixeltwin.llm import corpus_counts, language_model, queries
from pixeltwin.llm.language_model import score_documents
from tests.llm.corpora import documents
from tests.support import assert_same_rows


def trigrams(text: str) -> list[tuple]:
    tokens = ["start", "start", *text.encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


@pytest.fixture
def learned_weights(monkeypatch) -> list[np.ndarray]:
    captured = []
    original_learn = language_model._learn_weights
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured.append(original_learn(*args)) or captured[-1],
    )
    return captured


def test_scores_match_brute_force_across_many_shards(
    spark, mixed_dir, mixed_texts, monkeypatch, learned_weights
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 150_000)
    monkeypatch.setattr(corpus_counts, "SHARD_KEYS", 40_000)
    rows = queries.language_model_scores(spark, mixed_dir).collect()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in mixed_texts
    }
    train_ngrams = [
        ngram
        for doc_id, text in mixed_texts.items()
        if not held_out[doc_id]
        for ngram in trigrams(text)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(3)
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(3)
    )
    vocab_size = len({ngram[-1] for ngram in train_ngrams})
    weights = learned_weights[0].reshape(4, -1, 4).tolist()

    def interpolated_probability(ngram: tuple) -> float:
        suffixes = [
            suffix
            for suffix in (ngram[2:], ngram[1:], ngram)
            if context_counts[suffix[:-1]]
        ]
        estimates = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[suffix] / context_counts[suffix[:-1]]
                for suffix in suffixes
            ),
        ]
        return sum(
            map(
                float.__mul__,
                weights[len(suffixes)][context_counts[suffixes[-1][:-1]].bit_length()],
                estimates,
            )
        )

    assert sorted(row.doc_id for row in rows) == sorted(mixed_texts)
    for row in rows:
        ngrams = trigrams(mixed_texts[row.doc_id])
        unigram_counts = [ngram_counts[ngram[2:]] for ngram in ngrams]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(ngrams),
            sum(map(bool, unigram_counts)),
            len(train_ngrams),
        )
        add_one_score = sum(
            log10((count + 1) / (len(train_ngrams) + vocab_size + 1))
            for count in unigram_counts
        )
        assert row.base_score == pytest.approx(add_one_score, 1e-10)
        assert row.score == pytest.approx(
            sum(log10(interpolated_probability(ngram)) for ngram in ngrams), 1e-5
        )


@pytest.mark.parametrize("max_fan_out", [4, corpus_counts.MAX_FAN_OUT])
def test_blocks_receive_corpus_totals_with_direct_and_multi_stage_fan_out(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(corpus_counts, "SHARD_KEYS", 100)
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", max_fan_out)
    rng = np.random.default_rng(1)
    keys = rng.choice(rng.integers(2**64, size=400, dtype=np.uint64), (12, 100))
    blocks = spark.range(12).selectExpr("id AS block", "id % 3 AS part")
    result = corpus_counts.compute_corpus_counts(
        blocks, lambda block: keys[block["block"]], keys.size
    ).toArrow()
    kept_counts = Counter(keys[0::3].ravel())
    deleted_counts = Counter(keys[1::3].ravel())
    for block in range(12):
        block_rows = result.filter(pa.compute.field("block") == block)
        for column, counts in [
            ("totals", kept_counts + deleted_counts),
            ("kept_totals", kept_counts),
        ][: 1 + (block % 3 == 1)]:
            assert corpus_counts.totals_in_key_order(block_rows, column).tolist() == [
                counts[key] for key in np.unique(keys[block])
            ]
    assert np.sum(result["n_distinct"]) == len(kept_counts + deleted_counts) and np.sum(
        result["n_distinct_kept"]
    ) == len(kept_counts)


@pytest.mark.parametrize("follows_rule", [True, False])
def test_interpolation_weights_fit_ngram_order_of_generated_text(spark, follows_rule):
    rng, texts = random.Random(1), []
    for _ in range(600):
        words = rng.choices(range(30), k=40)
        for i in range(2, 40 * follows_rule):
            words[i] = (words[i - 1] + 7 * words[i - 2] + rng.randrange(2)) % 30
        texts.append(" ".join(map(str, words)))
    scores = score_documents(
        documents(spark, enumerate(texts)), F.col("doc_id") >= 100
    ).filter("doc_id < 100")
    perplexity = scores.selectExpr("pow(10, -sum(score) / sum(n_tokens))").first()[0]
    assert perplexity < 3 if follows_rule else 30 < perplexity < 32


def test_handles_nulls_duplicates_and_empty_training_set(spark):
    docs = documents(spark, [(None, None), (1, "A a"), (1, "A a")])
    assert_same_rows(
        score_documents(docs, F.lit(True), order=2).drop("score"),
        [(None, 1, 1, log10(0.4), 7), *[(1, 3, 3, log10(0.5 * 0.5 * 0.4), 7)] * 2],
    )
    untrained_scores = score_documents(docs, F.lit(None).cast("boolean"))
    assert_same_rows(
        untrained_scores, [(None, 1, 0, 0.0, 0.0, 0), *[(1, 3, 0, 0.0, 0.0, 0)] * 2]
    )
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
