import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pixeltwin.llm import bpe, queries
from pixeltwin.llm.texts import resolve_tokenizer_path
from tests.llm.corpora import documents
from tests.support import assert_same_rows


def load_encoders(name: str) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Vocabulary.load(name), reference


@pytest.fixture(scope="module")
def english():
    return load_encoders("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def multilingual():
    return load_encoders("byte_bpe_multi_50k.tiktoken")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, mixed_dir, mixed_texts, english
):
    encoded = {
        doc_id: english[1].encode_ordinary(text) for doc_id, text in mixed_texts.items()
    }
    expected = [
        (i, len(ids), sha256(" ".join(map(str, ids))), sha256(mixed_texts[i]))
        for i, ids in encoded.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, mixed_dir), expected)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x800))
        | st.text("aaab \n's0é語", max_size=900),
        max_size=6,
    )
)
def test_arbitrary_text_encoding_matches_tiktoken(english, multilingual, texts):
    for vocabulary, reference in (english, multilingual):
        assert vocabulary.encode_batch(
            pa.array(texts, pa.string())
        ).to_pylist() == reference.encode_ordinary_batch(texts)


def test_encoding_matches_tiktoken_at_bucket_boundaries(english):
    texts = [
        (pattern * 600)[: width + offset]
        for width in bpe.BUCKET_WIDTHS
        for offset in (0, 1)
        for pattern in ("a", "xthe")
    ]
    assert english[0].encode_batch(pa.array(texts)).to_pylist() == english[
        1
    ].encode_ordinary_batch(texts)


def test_invalid_token_ids_decode_to_null(spark, english):
    ids_df = spark.createDataFrame(
        [([15496, 995],), ([],), (None,), ([None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    decoded = ids_df.select(bpe.decode("ids", english[0])).collect()
    assert [row[0] for row in decoded] == [b"Hello world", b"", *[None] * 4]


def test_encode_handles_nulls_duplicates_and_empty_input(spark, english):
    rows = [(None, None), (1, "Hello"), (1, "Hello")]
    assert_same_rows(
        bpe.encode(documents(spark, rows), english[0]),
        [(None, []), (1, [15496]), (1, [15496])],
    )
    assert bpe.encode(documents(spark, []), english[0]).count() == 0
