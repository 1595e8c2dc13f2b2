"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardflow.llm.tasks import iter_slices
from wardflow.llm.words import WHITE_SPACE, RaggedArray

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 12
_PROBE_WORDS = ("It's", "1984,", "naïve", "-", "(reader)", "of", "the")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the process-wide encoder, so that later tasks reuse its word cache."""
    return Encoder(definition)


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a word has the same token ids in any context. Each
    distinct word is then encoded once and cached, which is many times faster. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE_WORDS for token in self._encode(word).ids
        ]
        self.by_word = all(
            self._encode(space + space.join(_PROBE_WORDS) + space).ids == per_word_ids
            for space in WHITE_SPACE
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.by_word:
            ids_per_text = [
                np.array(self._encode(text.as_py()).ids, ID_TYPE) for text in texts
            ]
            return RaggedArray.of_sizes(
                np.concatenate(ids_per_text), [len(ids) for ids in ids_per_text]
            )

        # Arrow's memory pool would otherwise retain the large hash table from the previous call.
        pa.default_memory_pool().release_unused()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        new_ids = [
            self._encode_words(new_words[chunk])
            for chunk in iter_slices(new_words, _BYTES_PER_CALL)
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = RaggedArray.from_binary(
            self._ids.take(dict_encoded.indices[num_cached:]), ID_TYPE
        )
        # Evict the newest cache entries first, since frequent words tend to be seen early.
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return RaggedArray(ids.values, ids.bounds[words.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._encode(" ".join(words.to_pylist()))
        word_starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(words).to_numpy() + 1)]
        )
        bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return RaggedArray(np.array(encoding.ids, ID_TYPE), bounds).to_binary()

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)
