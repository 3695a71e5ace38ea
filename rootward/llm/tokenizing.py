"""Tokenization with a ``tokenizers`` library file, cached so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rootward.errors import ConfigurationError
from rootward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    get_string_buffers,
)
from rootward.llm.words import is_space, span_hashes

ID_TYPE = np.dtype("<u4")

# Maximum token ids cached per worker: about 100 MB including their words and the hash table.
MAX_REMEMBERED_IDS = 2**23

# The code points of the Latin and basic Cyrillic blocks.
_ALPHABETS = (*range(0x41, 0x250), *range(0x400, 0x460))

_PROBE = "It's one  of\tthe 1 234 camelCase words,\n\n in a Café.\nNext, e.g. Straße .\r\n 'll мир\nx  "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder, name))


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer definition and end-of-document id. Serialized with each task, so executors do not need the file."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them.

        Each text is encoded as by ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.
        """
        ids, offsets = _get_cached_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachedWordEncoder:
    """Encodes texts word by word and caches the token ids of each word.

    This is exact for tokenizers that never merge a word with the whitespace or punctuation after it, such as
    byte-level and word-end BPE. If a tokenizer fails this check on a probe string, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_char_map(self._tokenizer)
        self._forget()
        self._by_word = bool(self._spelling)
        self._by_word &= self.encode(pa.array([_PROBE]))[
            0
        ].tolist() == self._encode_whole(_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            ids, lengths = _flatten_token_ids(
                map(self._encode_whole, texts.to_pylist())
            )
            return ids, lengths_to_offsets(lengths)
        data, text_offsets = get_string_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts).take(word_indices)
        ids = self._ids.take(ranges(starts.take(word_indices), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding any misses. Hash lookups are verified against the cached word."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        data, offsets = get_string_buffers(distinct_words)
        slots = (
            span_hashes(data, offsets[:-1], offsets[1:]) % len(self._entry_at)
        ).view(np.int64)
        cache_indices = self._entry_at.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), distinct_words)
        )
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        is_alphabetic = np.asarray(
            pc.match_substring_regex(
                distinct_words.take(misses), rf"\A ?[{letters}]+\z"
            )
        )
        misses = np.append(misses[is_alphabetic], misses[~is_alphabetic])
        self._entry_at[slots[misses]] = cache_indices[misses] = len(
            self._words
        ) + np.arange(len(misses))
        self._learn(distinct_words.take(misses), plain=int(is_alphabetic.sum()))
        return cache_indices

    def _learn(self, words: pa.Array, plain: int) -> None:
        """Encode and cache new words. The first ``plain`` go directly to the tokenizer's model, at a quarter of the cost."""
        texts = words.to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        fast_path_ids = (
            [token.id for token in tokenize(word.translate(self._spelling))]
            for word in texts[:plain]
        )
        ids, lengths = _flatten_token_ids(
            chain(fast_path_ids, map(self._encode_whole, texts[plain:]))
        )
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.append(
            self._ids, ids
        )

    def _forget(self) -> None:
        """Reset the cache so that every hash slot points to the empty word."""
        self._words, self._entry_at = pa.array([""]), np.zeros(
            MAX_REMEMBERED_IDS, np.int32
        )
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(2, np.int64)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), array("q")
    for token_ids in id_lists:
        ids.fromlist(token_ids)
        lengths.append(len(token_ids))
    return np.array(ids, ID_TYPE), np.array(lengths, np.int64)


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized and pre-tokenized form.

    Returns an empty map if the tokenizer does not pass such words to its model as a single piece.
    """
    if tokenizer.pre_tokenizer is None:
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if pre_tokenize("a") != ["a"] or len(pre_tokenize(" a")) != 1:
        return {}
    pieces_by_code = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in _ALPHABETS
        if chr(code).isalpha()
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1]} | {
        code: pieces[0][1:-1]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 text that no token crosses.

    A missed boundary only affects performance, so only guaranteed ones are marked: between a visible character and
    whitespace, between a letter and a period or comma, and after a single newline between a visible character and a letter.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= data[:-1] >= 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space(data[1:]) | is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_boundary


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _CachedWordEncoder:
    """Return the worker process's encoder, reused across tasks. Parallelism is off by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachedWordEncoder(definition)
