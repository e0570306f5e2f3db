"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word only once when the result is identical."""

import os
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pixeltwin.llm.arrays import concat_binary_runs, lengths_to_offsets
from pixeltwin.llm.texts import Words
from pixeltwin.llm.word_cache import WordCache

ID_BYTES = 4

_WORDS_PER_CALL = 256

# Detects whether a tokenizer ignores case and whitespace and splits on punctuation, as per-word encoding requires.
_PROBE_TEXT = " It's 12 34\t\tOf\nthe, .  ́words\r\n\x0b\x0cEND?! Café' "


def _split_and_lowercase(words: pa.Array) -> pa.Array:
    """Split each word into ASCII-lowercased letters and trailing punctuation. Other words yield ``(word, "")``."""
    stripped = pc.ascii_rtrim(words, string.punctuation)
    is_alpha = pc.utf8_is_alpha(stripped)
    sizes, prefix_sizes = (
        pc.binary_length(part).to_numpy()
        for part in (words, pc.if_else(is_alpha, stripped, words))
    )
    offsets = lengths_to_offsets(
        np.column_stack([prefix_sizes, sizes - prefix_sizes]).ravel()
    ).astype(np.int32)
    data_buffer = pc.if_else(is_alpha, pc.ascii_lower(words), words).buffers()[2]
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer or pa.py_buffer(b"")
    )


def _split_id_bytes(ids: np.ndarray, offsets: np.ndarray) -> Iterable[bytes]:
    byte_offsets = (offsets * ID_BYTES).tolist()
    return map(ids.tobytes().__getitem__, map(slice, byte_offsets, byte_offsets[1:]))


class WordEncoder:
    """Encodes texts as token ids, without special tokens, serialized as little-endian uint32 bytes."""

    def __init__(self, tokenizer_json: str):
        # Each task has a single core, so the library's thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        self._is_word_end[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = WordCache()
        self._by_words = list(self._encode_by_words(pa.array([_PROBE_TEXT]))) == [
            self._ids(_PROBE_TEXT).tobytes()
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _encode_any(self, words: list[str]) -> Iterable[bytes]:
        """Encode words as a single text, which is much cheaper than one call per word, and split the ids by offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        return _split_id_bytes(
            np.array(encoding.ids, "<u4"), np.searchsorted(token_starts, word_starts)
        )

    def _encode_letters(self, words: list[str]) -> Iterable[bytes]:
        """Encode alphabetic words, skipping offset tracking if each word has exactly one end-of-word token."""
        ids = self._ids(" ".join(words))
        word_ends = np.flatnonzero(self._is_word_end[ids]) + 1
        return (
            _split_id_bytes(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_any(words)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_strings = words.to_numpy(zero_copy_only=False)
        ids_by_word = {}
        for filter_fn, encode_fn in (
            (filter, self._encode_letters),
            (filterfalse, self._encode_any),
        ):
            selected_words = list(filter_fn(str.isalpha, word_strings))
            for start in range(0, len(selected_words), _WORDS_PER_CALL):
                batch = selected_words[start : start + _WORDS_PER_CALL]
                ids_by_word.update(zip(batch, encode_fn(batch)))
        return pa.array(
            map(ids_by_word.get, word_strings), pa.binary(), size=len(words)
        )

    def _encode_by_words(self, texts: pa.Array) -> Iterable[bytes]:
        words = Words.split(texts)
        parts = _split_and_lowercase(words.vocabulary).dictionary_encode()
        encoded_parts = self._known.values_of(
            parts.dictionary, self._encode_words
        ).take(parts.indices)
        encoded_words = concat_binary_runs(
            encoded_parts, np.arange(0, len(encoded_parts) + 1, 2)
        )
        return concat_binary_runs(
            encoded_words.take(words.ids), words.offsets
        ).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> Iterable[bytes]:
        if self._by_words:
            return self._encode_by_words(texts)
        return (self._ids(text).tobytes() for text in texts.to_pylist())


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """Return the per-process encoder, so that a reused worker keeps its word cache across tasks."""
    return WordEncoder(tokenizer_json)
