import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from pixeltwin.llm import packing, queries
from pixeltwin.llm.packing import (
    PackingLimits,
    BestFitPacker,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from pixeltwin.llm.texts import resolve_tokenizer_path
from pixeltwin.llm.word_encoder import WordEncoder
from tests.llm.corpora import documents, make_random_words

WORD_BPE = "word_bpe_49k.json"


def assert_packed(
    pieces, texts: dict[int, str], tokenizer_name: str, capacity: int, max_padding: int
) -> None:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(
            (piece.start, piece.length, piece.ids_crc32, piece.doc_tokens)
        )
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document.keys() == texts.keys()
    for doc_id, doc_pieces in by_document.items():
        ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4"
        )
        starts, lengths, checksums, totals = zip(*sorted(doc_pieces))
        assert (
            [*starts, len(ids)] == [0, *accumulate(lengths)]
            and set(totals) == {len(ids)}
            and min(lengths) > 0
        )
        assert list(checksums) == [
            zlib.crc32(ids[start : start + n]) for start, n in zip(starts, lengths)
        ]
    paddings = []
    for sequence_pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(sequence_pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        paddings.append(capacity - sum(lengths))
    assert (
        min(paddings) >= 0 and sum(padding > max_padding for padding in paddings) <= 1
    )


def test_packs_every_token_exactly_once_with_bounded_padding(
    spark, mixed_dir, mixed_texts
):
    pieces = queries.packing(spark, mixed_dir)
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    assert pieces.dtypes == [(name, "bigint") for name in columns]
    pieces = pieces.collect()
    assert_packed(pieces, mixed_texts, WORD_BPE, 4096, 32)
    assert sum(
        piece.start > 0 and piece.doc_tokens <= 4096 for piece in pieces
    ) < 0.05 * len(mixed_texts)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_merges_partial_sequences_across_multiple_levels(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "MERGED_WINDOWS", 2)
    rng = random.Random(1)
    texts = {
        n: "  ".join(make_random_words(rng, rng.randint(0, 40))) for n in range(200)
    }
    pieces = pack_documents(
        documents(spark, texts.items(), 7),
        name,
        2,
        capacity=64,
        open_windows=3,
        max_padding=2,
    )
    assert_packed(
        pieces.selectExpr("*", "crc32(ids) AS ids_crc32").collect(), texts, name, 64, 2
    )


def test_task_retries_do_not_lose_or_duplicate_tokens(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    texts = {n: " ".join(make_random_words(random.Random(n), n)) for n in range(60)}
    docs = documents(spark, texts.items()).select("doc_id", "text")
    pieces = pack_documents(
        docs.mapInArrow(fail_once, docs.schema), WORD_BPE, 2, capacity=64, max_padding=2
    )
    assert_packed(
        pieces.selectExpr("*", "crc32(ids) AS ids_crc32").collect(),
        texts,
        WORD_BPE,
        64,
        2,
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[WordEncoder, Tokenizer]:
    tokenizer_json = resolve_tokenizer_path(WORD_BPE).read_text("utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("aJsİΣé語 \n'.!<|1\xa0\x1c\u030c\u1100\u1161", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    expected = [
        np.array(encoding.ids, "<u4").tobytes()
        for encoding in encoders[1].encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encoders[0]._by_words and list(encoders[0].encode(pa.array(texts))) == expected
    )


def test_packer_selects_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(
        PackingLimits(capacity=10, open_windows=2, max_padding=10), level=0, task=0
    )
    for doc_id, length in enumerate([5, 7, 2, 6]):
        packer.add(Piece(doc_id, 0, length, length, bytes(4 * length)))
    assert packer.take_rows().select(["doc_id", "offset"]).to_pydict() == {
        "doc_id": [1, 2],
        "offset": [0, 7],
    }


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_consolidation_leaves_at_most_one_partial_sequence(lengths):
    packer = BestFitPacker(
        PackingLimits(capacity=20, open_windows=8, max_padding=1), level=1, task=0
    )
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, 0, length, length, bytes(4 * length)))
    packer.consolidate()
    packer.close(as_leftovers=True)
    sequences = (
        pa.table(packer.take_rows())
        .group_by(["sequence_id", "leftover_of"])
        .aggregate([("length", "sum")])
    )
    completed_lengths = [
        row["length_sum"] for row in sequences.to_pylist() if row["leftover_of"] is None
    ]
    assert (
        set(completed_lengths) <= {19, 20}
        and len(sequences) <= len(completed_lengths) + 1
    )
    assert sum(sequences["length_sum"].to_pylist()) == sum(lengths)


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(0, []), (3, [[2, 2, 2, 9, 9, 9, 9, 9]]), (4, [[2, 2, 2, 2]])],
)
def test_null_and_duplicate_rows_are_packed_and_padded(spark, n_rows, expected):
    pieces = pack_documents(
        documents(spark, [(None, None)] * n_rows), WORD_BPE, 2, capacity=8
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in build_padded_sequences(pieces, 9, 8).collect()
    ] == expected
