"""Encode batches of texts as token ids with a pretrained tokenizer."""

import os
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from tokenizers import Tokenizer

from clonetally.llm.words import Words, byte_class, segment_sums

LETTERS = byte_class(string.ascii_letters)
CACHE_BYTES = 192 * 1024 * 1024
BYTES_PER_ENTRY = 120
WORDS_PER_CALL = 512


def _to_pylist(values: pa.Array) -> list:
    """Convert to a list via NumPy, which is ten times faster than ``to_pylist`` on short strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Encodes whole texts with a Hugging Face ``tokenizers`` tokenizer loaded from JSON."""

    def __init__(self, tokenizer_json: str):
        # Spark gives a task one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. No special tokens are added."""
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32())).flatten().to_numpy(), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches the result, which is several times faster than ``TextEncoder``.

    The ids are identical provided that the tokenizer drops whitespace and never merges a word with another word
    or with trailing punctuation. The cache is cleared once it exceeds about ``cache_bytes``.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        super().__init__(tokenizer_json)
        special_token_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = byte_class(
            "".join(set(string.punctuation) - set(special_token_chars))
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocab = self.tokenizer.get_vocab()
        self._ends_word = np.zeros(1 + max(vocab.values()), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._memory: dict[bytes, bytes] = {}
        self._memory_bytes = 0
        self._cache_bytes = cache_bytes

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as pre-tokenized input, returning the token ids and each word's end offset."""
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.searchsorted(
            encoding.word_ids, np.arange(len(words)), "right"
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string, which is twice as fast as ``_encode_apart``.

        Falls back to that method unless there is exactly one end-of-word token per word.
        """
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_apart(words)

    def _learn(self, words: pa.Array) -> None:
        """Encode uncached words and cache their token ids as bytes."""
        is_alpha = pc.utf8_is_alpha(words)
        for mask, encode in (is_alpha, self._encode_together), (
            pc.invert(is_alpha),
            self._encode_apart,
        ):
            pending = _to_pylist(words.filter(mask))
            for start in range(0, len(pending), WORDS_PER_CALL):
                batch = pending[start : start + WORDS_PER_CALL]
                ids, ends = encode(batch)
                data, offsets = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
                self._memory.update(
                    zip(
                        map(str.encode, batch),
                        (data[lo:hi] for lo, hi in pairwise(offsets)),
                    )
                )
                self._memory_bytes += len(data)
        self._memory_bytes += words.nbytes + BYTES_PER_ENTRY * len(words)

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each distinct word's token ids as bytes, encoding and caching any misses."""
        if self._memory_bytes > self._cache_bytes:
            self._memory, self._memory_bytes = {}, 0
        cached_ids = pa.array(
            list(map(self._memory.get, _to_pylist(distinct_words))), pa.large_binary()
        )
        cache_misses = distinct_words.filter(cached_ids.is_null())
        self._learn(cache_misses.cast(pa.large_string()))
        new_ids = pa.array(
            list(map(self._memory.get, _to_pylist(cache_misses))), pa.large_binary()
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        words.cut_between(LETTERS, self._punctuation)
        dict_encoded = words.spellings().dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        counts = (
            segment_sums(pc.binary_length(ids_per_word).to_numpy(), words.bounds) // 4
        )
        return np.frombuffer(ids_per_word.buffers()[2], np.uint32, counts.sum()), counts


class EncoderCache:
    """Holds one encoder per Python worker, reusing up to about ``cache_bytes`` of cached words across tasks.

    This package need not be installed on executors, so the encoder cannot be a module-level variable. It is stored
    in the worker's copy of a broadcast variable instead.
    """

    def __init__(
        self, sc: SparkContext, tokenizer_json: str, by_word: bool, cache_bytes: int
    ):
        self._slot = sc.broadcast({"json": tokenizer_json})
        self._by_word = by_word
        self._cache_bytes = cache_bytes

    def get(self) -> TextEncoder:
        """Return this worker's encoder, creating it on first use."""
        state = self._slot.value
        if "encoder" not in state:
            tokenizer_json = state["json"]
            state["encoder"] = (
                WordEncoder(tokenizer_json, self._cache_bytes)
                if self._by_word
                else TextEncoder(tokenizer_json)
            )
        return state["encoder"]

    def release(self) -> None:
        """Unpersist the broadcast variable from the executors."""
        self._slot.unpersist()
