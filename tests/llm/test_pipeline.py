import random
from types import SimpleNamespace

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_random_words,
    write_dataset,
)
from tests.llm.test_packing import WORD_BPE, assert_packed


@pytest.fixture(scope="module")
def corpus() -> SimpleNamespace:
    rng = random.Random(1)
    clean_texts = {
        n: " ".join(make_random_words(rng, 200, "abcdefgh" if n % 2 else "mnopqrst"))
        for n in range(40)
    }
    # This credential is fake test data.
    text_with_secret = (
        " ".join(make_random_words(rng, 50, "abcdefgh")) + " token=Zx81kPq0vLm3"
    )
    rows = [
        *((n, text, "ab" if n % 2 else "mn") for n, text in clean_texts.items()),
        *((100 + n, text, "ab") for n, text in enumerate([None, "", "12 34"])),
        (1, clean_texts[1], "ab"),
        (110, clean_texts[3].replace(" ", "\n"), None, None),
        (120, " ".join(apply_random_edits(rng, clean_texts[5].split(), 1)), "ab"),
        (None, text_with_secret, "ab"),
    ]
    return SimpleNamespace(
        rows=rows,
        survivors={
            **clean_texts,
            None: text_with_secret.replace("Zx81kPq0vLm3", "<SECRET>"),
        },
    )


def test_each_stage_transforms_rows_and_preserves_schema(spark, corpus, tmp_path):
    docs = documents(spark, corpus.rows)
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "unused")
        assert result.dtypes == docs.dtypes
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        row_counts.append(docs.count())
    assert (
        row_counts == [44, 42, 41, 41]
        and dict(docs.select("doc_id", "text").collect()) == corpus.survivors
    )


def test_end_to_end_run_packs_retained_documents(spark, corpus, tmp_path):
    pieces = corpus_pipeline.run(spark, write_dataset(tmp_path, corpus.rows))
    assert_packed(pieces.collect(), corpus.survivors, WORD_BPE, 4096, 32)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [])).count() == 0
