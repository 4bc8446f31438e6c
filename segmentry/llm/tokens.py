"""Tokenization with a ``tokenizers`` file, caching each distinct word's token ids per worker."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from segmentry.llm.batches import MB, lengths_to_offsets, pack_binary, unpack_binary
from segmentry.llm.words import hash_spans

# Operators output token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 2 * MB

_CACHE_SLOTS = 2**22
_CACHE_BYTES = 24 * MB
_WORDS_PER_CALL = 64

# The normalizers and pre-tokenizers of byte-level BPE and of lower-case BPE with end-of-word
# suffixes. Neither produces tokens that span a boundary from ``_split_into_words``.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_CACHEABLE_STEPS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL, "use_regex": False},
    ],
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _supports_word_cache(definition: dict) -> bool:
    steps = []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition[component]:
            steps += step.get(sequence_key, [step])
    only_special = all(token["special"] for token in definition["added_tokens"])
    return steps in _WORD_CACHEABLE_STEPS and only_special


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly where whitespace begins and between a letter and a period or comma.

    Return the words and each text's offset into them, ending with the total word count.
    """
    data, sizes = unpack_binary(texts, np.uint8)
    left, right = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((right == ord(" ")) | (right == ord("\n"))) & (left > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (left >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[1:-1] |= ((right == ord(".")) | (right == ord(","))) & (
        (left | 0x20) - ord("a") < 26
    )
    is_boundary[lengths_to_offsets(sizes)] = True
    starts = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
    return words, np.searchsorted(starts, lengths_to_offsets(sizes))


class _WordCache:
    """A size-bounded cache from words to packed token ids, stored in flat arrays.

    Lookups compare the stored word to detect hash collisions. Each slot keeps the first word seen,
    since frequent words tend to appear early. A full cache evicts the newer half of its entries.
    """

    def __init__(self):
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        # Words are never empty, so entry 0 is the sentinel for a free slot.
        self._entries = pa.record_batch({"word": [""], "ids": [b""]})

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of distinct ``words``, calling ``encode`` on cache misses."""
        if self._entries.nbytes > _CACHE_BYTES:
            self._entries = self._entries[: len(self._entries) // 2]
            self._slots[self._slots >= len(self._entries)] = 0
        data, sizes = unpack_binary(words, np.uint8)
        slots = (
            hash_spans(data.tobytes(), lengths_to_offsets(sizes)[:-1], sizes)
            % _CACHE_SLOTS
        )
        cached = self._entries.take(self._slots[slots])
        is_miss = pc.not_equal(cached["word"], words)
        new_entries = pa.record_batch(
            {"word": words.filter(is_miss), "ids": encode(words.filter(is_miss))}
        )
        slots = slots[is_miss.to_numpy(zero_copy_only=False)]
        is_free = self._slots[slots] == 0
        entries = pa.concat_batches([self._entries, new_entries.filter(is_free)])
        self._entries, new_indices = entries, np.arange(
            len(self._entries), len(entries)
        )
        self._slots[slots[is_free]] = new_indices
        return pc.replace_with_mask(cached["ids"], is_miss, new_entries["ids"])


class _WorkerTokenizer:
    """A per-worker ``Tokenizer`` wrapper that caches token ids by word."""

    def __init__(self, definition: str, id_type: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._cache = _WordCache()
        # A word is delimited by a suffix on its last token or the byte-level space on its first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            for token in vocabulary
        ]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for space-prefixed alphabetic words, which can be joined into one input."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self.encode(
            ["".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        )
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self.encode(words)
        return ids, (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )

    def _encode_new(self, words: pa.Array) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        words = words.to_numpy(zero_copy_only=False)
        encoded = self._encode_plain(words[is_plain].tolist()), self.encode(
            words[~is_plain].tolist()
        )
        packed = pa.concat_arrays(
            [pack_binary(ids, np.diff(offsets)) for ids, offsets in encoded]
        )
        return packed.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each of the distinct ``words``, using the cache."""
        return self._cache.look_up(words.cast(pa.string()), self._encode_new)


class Encoder:
    """A tokenizer that is broadcast to executors. Only the driver needs access to the file.

    Token ids match those of ``tokenizers`` without added special tokens, followed by ``end_id``.
    Special token strings in the input are encoded as ordinary text, and nulls as empty strings.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2") if self.n_ids <= 2**16 else ID_TYPE
        self._word_by_word = _supports_word_cache(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def _tokenizer(self) -> _WorkerTokenizer:
        """Return the worker's tokenizer, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = _WorkerTokenizer(state["definition"], self.id_type)
        return state["tokenizer"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids in the compact ``id_type``, and each text's token count."""
        texts = texts.fill_null("")
        if self._word_by_word:
            words, text_offsets = _split_into_words(texts)
            words = words.dictionary_encode()
            packed_ids = self._tokenizer().encode_words(words.dictionary)
            ids, tokens_per_word = unpack_binary(
                packed_ids.take(words.indices), self.id_type
            )
            offsets = lengths_to_offsets(tokens_per_word)[text_offsets]
        else:
            ids, offsets = self._tokenizer().encode(texts.to_pylist())
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1
