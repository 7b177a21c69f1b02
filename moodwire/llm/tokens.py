"""Encode text with a `tokenizers` file, caching the token ids of each distinct word."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodwire.llm.batches import lengths_to_offsets, raw_bytes

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Bytes of text to pass to an encoder per call.
CHUNK_BYTES = 4 << 20

_MEMORY_BYTES = 32 << 20
_FRAGMENTS_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = (
    "It's of the  two,\tthree... \n\n In 2024 (é)! x_y a-b  c.\nWe'll stop.com \n"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that matches full-text tokenization, without added special tokens.

    Tokenizers that pre-tokenize into words never merge a word with the following whitespace or
    punctuation. Texts are split at those boundaries, and the ids of recent fragments are cached, up
    to 32 MB. Splitting is disabled if it changes how the tokenizer encodes a probe text.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()
        self._cuts_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `eos_id` after each text, and per-text counts."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            is_boundary[1:-1] |= _is_word_boundary(data)
        fragment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(fragment_offsets) - 1, buffers
        )
        dict_encoded = fragments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, text_offsets)
        ]
        return (
            np.insert(ids.values.to_numpy(), id_offsets[1:], eos_id),
            np.diff(id_offsets) + 1,
        )

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, encoding and storing any cache misses."""
        if self._fragments.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode_each(misses)])
        self._fragments = pa.concat_arrays([self._fragments, misses])
        return self._ids.take(cache_indices)

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        ids = [np.empty(0, ID_TYPE)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask over adjacent UTF-8 byte pairs that is true where a word definitely ends."""
    before, after = data[:-1], data[1:]
    is_visible = before > ord(" ")
    non_ascii_indices = np.flatnonzero(before >= 0x80)
    is_visible[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES
    )
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    space_follows = (after == ord(" ")) | (after == ord("\n"))
    punctuation_follows = (after >= ord("!")) & (after <= ord("/"))
    return (is_visible & space_follows) | (is_letter & punctuation_follows)
