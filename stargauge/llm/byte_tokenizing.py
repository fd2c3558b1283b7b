"""Batch tokenization using a byte-level tokenizer file from the ``tokenizers`` library."""

import codecs
from array import array
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

_WORD_BATCH_SIZE = 200

# Short segments are cached in a fixed-size hash table until their token ids reach this memory limit.
_SLOT_BITS = 21
_MAX_REMEMBERED_BYTES = 32 << 20

# A short segment's cache key is its own bytes, padded with 0xFF (never valid in UTF-8). There is one mask per length.
_KEY_BYTES = 24
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**63, size=_KEY_BYTES // 8, dtype=np.uint64) * 2
    + 1
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
_SPACE_CHAR = _BYTE_TO_CHAR[0x20]


class ByteLevelEncoder:
    """Batch encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokenizers never merge across word boundaries, where a word is a space followed by letters. Texts are
    therefore split into word and non-word segments, and each distinct segment is encoded once, which is many times
    faster. Other tokenizers fall back to encoding one text at a time.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.works_by_word = _supports_per_word_encoding(self._tokenizer)
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocab = self._tokenizer.get_vocab()
        self._starts_word = np.zeros(max(vocab.values()) + 1, bool)
        self._starts_word[
            [
                token_id
                for token, token_id in vocab.items()
                if token.startswith(_SPACE_CHAR)
            ]
        ] = True
        self._is_letter = np.array(
            [chr(code_point).isalpha() for code_point in range(0x800)]
        )
        self._slot_keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._slot_places = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._remembered = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's end offset into them."""
        if not self.works_by_word:
            ids, offsets = _strings_to_buffers(self._whole(texts))
            return ids.view(np.uint32), offsets[1:] // 4
        data, offsets = _strings_to_buffers(texts)
        word_starts, word_ends = self._words(data, offsets)
        is_word_start, is_boundary = np.zeros((2, len(data) + 1), bool)
        is_word_start[word_starts] = is_boundary[offsets] = is_boundary[word_starts] = (
            is_boundary[word_ends]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = _strings_to_buffers(
            self._piece_ids(data, boundaries, is_word_start)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets[1:])] // 4,
        )

    def _words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of words made of one- or two-byte letters and followed by an ASCII character."""
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        lead_idx = np.flatnonzero(data >> 5 == 0b110)
        lead_idx = lead_idx[
            self._is_letter[
                (data[lead_idx] & 0x1F).astype(np.uint16) << 6
                | data[lead_idx + 1] & 0x3F
            ]
        ]
        is_letter[lead_idx] = is_letter[lead_idx + 1] = True
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_word = (data[starts - 1] == 0x20) & (data.take(ends, mode="clip") < 0x80)
        # Exclude letters at the start of a text: any preceding space or letters belong to the previous text.
        next_run_idx = np.searchsorted(
            ends, offsets[offsets < ends.max(initial=0)], "right"
        )
        is_word[next_run_idx[starts[next_run_idx] <= offsets[: len(next_run_idx)]]] = (
            False
        )
        return starts[is_word] - 1, ends[is_word]

    def _piece_ids(
        self, data: np.ndarray, boundaries: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return each segment's token ids. Distinct cache misses are encoded once and cached if their slot is free."""
        lengths = np.diff(boundaries)
        keys = _read_prefix_bytes(data, boundaries[:-1])
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> (64 - _SLOT_BITS)).view(np.int64)
        indices = self._slot_places[slots]
        key_diffs = self._slot_keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(
            (indices < 0) | (reduce(np.bitwise_or, key_diffs.T) != 0)
        )

        distinct = (
            _buffers_to_strings(data, boundaries).take(misses).dictionary_encode()
        )
        unique_misses = np.empty(len(distinct.dictionary), np.int64)
        unique_misses[distinct.indices.to_numpy()] = misses
        is_word = is_word_start[boundaries[unique_misses]]
        words = distinct.dictionary.filter(is_word)
        non_words = distinct.dictionary.filter(~is_word)
        ids = pa.concat_arrays(
            [self._remembered, self._merged(words), self._whole(non_words)]
        )
        new_idx = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word))
            + len(self._remembered)
            - 1
        )
        indices[misses] = new_idx[distinct.indices.to_numpy()]

        if ids.nbytes <= _MAX_REMEMBERED_BYTES:
            inserts = unique_misses[
                (lengths[unique_misses] < _KEY_BYTES)
                & (self._slot_places[slots[unique_misses]] < 0)
            ]
            inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
            self._slot_keys[slots[inserts]], self._slot_places[slots[inserts]] = (
                keys[inserts],
                indices[inserts],
            )
            self._remembered = ids
        return ids.take(indices)

    def _merged(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges directly to batches of words, then split the token ids at each word start."""
        (data, offsets), ids = _strings_to_buffers(words), []
        for batch in np.split(data, offsets[_WORD_BATCH_SIZE::_WORD_BATCH_SIZE]):
            line, _ = codecs.charmap_decode(batch, "strict", _BYTE_TO_CHAR)
            ids += self._merges.encode_batch_fast(
                [line.replace(_SPACE_CHAR, f" {_SPACE_CHAR}")]
            )[0].ids
        ids = np.array(ids, np.uint32)
        return _buffers_to_strings(
            ids, 4 * np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            array("I", encode([text])[0].ids).tobytes()
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return pa.array(ids, pa.large_binary())


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check for a standard byte-level pre-tokenizer, no normalizer, and no added tokens that can overlap a word."""
    pre_tok = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tok, pre_tokenizers.ByteLevel)
        and pre_tok.use_regex
        and not pre_tok.add_prefix_space
    )
    can_overlap_word = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or " " in token.content
        or token.content[0].isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_standard and tokenizer.normalizer is None and not can_overlap_word


def _read_prefix_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    windows = np.ndarray(
        len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
    )
    return windows[starts].view(np.uint64).reshape(-1, _KEY_BYTES // 8)


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the zero-copy inverse of ``_strings_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
