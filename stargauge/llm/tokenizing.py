"""Encode batches of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXT_BATCH_SIZE = 256
_RUN_BATCH_SIZE = 500

# Words are deduplicated across about this much text, which bounds the memory a task needs for them.
_MAX_BATCH_BYTES = 16 << 20

# A plain word is a run of Latin-1 letters followed by a run of punctuation. Normalization can only lowercase it.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&()*,.:;?'
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]*)(?P<marks>[{_PUNCTUATION}]*)$"


class Encoder:
    """A batch encoder that produces exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the vocabulary has an end-of-word suffix and discards whitespace and case, a word's ids do not depend on its
    context. Each distinct word in a batch is then encoded once, and plain words go straight to the BPE merges, which
    is several times faster. Other vocabularies fall back to encoding one text at a time.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(
            [
                f" {_LETTERS}{_PUNCTUATION}\t\r\n{' '.join(_LETTERS)}  Word{' word'.join(_PUNCTUATION)}"
            ]
        )
        self.works_by_word = bool(suffix) and next(self._by_word([probe])).equals(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of ``texts``, which must not be null, in input order and in small batches."""
        batches = [
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        ]
        if not (self.works_by_word and batches):
            return map(self._whole, batches)
        n_groups = math.ceil(texts.nbytes / _MAX_BATCH_BYTES)
        return chain.from_iterable(map(self._by_word, _split_evenly(batches, n_groups)))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
            _ID_LIST_TYPE,
        )

    def _by_word(self, batches: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode word by word. Only one batch's words are held as strings at a time; the rest are dictionary-encoded."""
        offsets, words = zip(*map(_dictionary_encode_words, batches), strict=True)
        words = pa.chunked_array(words).unify_dictionaries().chunks
        word_ids = self._word_ids(words[0].dictionary)
        for batch_offsets, batch_words in zip(offsets, words, strict=True):
            yield _concat_lists(word_ids.take(batch_words.indices), batch_offsets)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        letters, punctuation, other_words = _split_plain_words(words)
        parts = pa.concat_arrays(
            [
                _encode_distinct(self._runs, letters),
                _encode_distinct(self._whole, punctuation),
                _encode_distinct(self._whole, other_words),
            ]
        )
        indices = np.arange(len(parts) + 1, dtype=np.int32)
        return _concat_lists(
            parts.take(indices[:-1].reshape(3, -1).T.ravel()), indices[::3]
        )

    def _runs(self, letter_runs: pa.Array) -> pa.ListArray:
        """Encode runs of lowercase letters in batches, then split the ids at end-of-word tokens."""
        ids = [np.empty(0, np.uint32)]
        for start in range(0, len(letter_runs), _RUN_BATCH_SIZE):
            line = " ".join(
                letter_runs[start : start + _RUN_BATCH_SIZE].to_numpy(
                    zero_copy_only=False
                )
            )
            ids.append(
                np.array(self._merges.encode_batch_fast([line])[0].ids, np.uint32)
            )
        ids = np.concatenate(ids)
        word_offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        n_nonempty = np.append(
            0, np.cumsum(pc.binary_length(letter_runs).to_numpy() > 0)
        )
        return pa.ListArray.from_arrays(word_offsets.take(n_nonempty, mode="clip"), ids)


def _split_evenly(items: list, n_parts: int) -> list[list]:
    size = math.ceil(len(items) / n_parts)
    return [items[start : start + size] for start in range(0, len(items), size)]


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.offsets.to_numpy(), word_lists.flatten().dictionary_encode()


def _split_plain_words(words: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the lowercased letters and punctuation of plain words, and other words intact; unused entries are empty."""
    matches = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
    letters, punctuation = (group.fill_null("") for group in matches.flatten())
    return (
        pc.utf8_lower(letters),
        punctuation,
        pc.if_else(matches.is_valid(), "", words),
    )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.ListArray], strings: pa.Array
) -> pa.ListArray:
    distinct = strings.dictionary_encode()
    # Arrow would otherwise retain the memory of its hash tables, which the tokenizer cannot reuse.
    pa.default_memory_pool().release_unused()
    return encode(distinct.dictionary).take(distinct.indices)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
