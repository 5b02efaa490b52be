"""Encode batches of text as token ids using a `tokenizers` definition."""

import os
import string
from collections.abc import Iterable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from paysieve.llm import arrays
from paysieve.llm.text import TextBatch, Units

_SLOT_BITS = 21
_POOL_IDS = 1 << 23
_WORDS_PER_CALL = 256
# Separates the words batched into one tokenizer call. It is a single byte that rarely occurs in text.
_DELIMITER = "\x01"


def _pretokenize(texts: TextBatch) -> Units:
    """Split texts into words, lowercasing initial capitals and splitting off a trailing period or comma after a letter."""
    words = texts.words()
    data = np.frombuffer(texts.data, np.uint8).copy()
    first = data[words.starts]
    second = data[words.starts + 1]
    last = data[words.ends - 1]
    data[words.starts[(first - ord("A") < 26) & (second < 0x80)]] |= 0x20
    has_trailing_punct = ((data[words.ends - 2] | 0x20) - ord("a") < 26) & (
        (last == ord(".")) | (last == ord(","))
    )
    split_indices = np.flatnonzero(has_trailing_punct)
    punct_offsets = words.ends[split_indices] - 1
    starts = np.insert(words.starts, split_indices + 1, punct_offsets)
    ends = np.insert(words.ends, split_indices, punct_offsets)
    return Units(data.tobytes(), starts, ends, texts.offsets)


class Encoder:
    """A caching encoder that returns the same ids as `Tokenizer.encode` without special tokens.

    A tokenizer that drops whitespace encodes each word independently. Most words in a corpus are repeats, so their ids
    are then stored in a fixed-size cache and only cache misses are tokenized. If the tokenizer is also case-insensitive
    and splits off punctuation, "Word." and "word" share a cache entry.
    """

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_DELIMITER)
        self._by_word = len(self._divider) == 1 and all(
            self._splits(f"{sep}of{sep}the{sep * 2}A.{sep}", "of", "the", "A.")
            for sep in string.whitespace
        )
        self._by_piece = all(self._splits(f"Of{punct}", "of", punct) for punct in ".,")
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        # Each entry packs a word's offset in the id pool (high 32 bits) and its token count (low 32 bits).
        self._places = np.zeros(1 << _SLOT_BITS, np.int64)
        self._pool, self._used = np.zeros(_POOL_IDS, np.uint32), 0

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _splits(self, text: str, *parts: str) -> bool:
        return self._ids(text) == list(chain.from_iterable(map(self._ids, parts)))

    def _one_by_one(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated ids and per-text token counts."""
        ids = [self._ids(text.decode(errors="replace")) for text in texts]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in one tokenizer call, falling back to `_one_by_one` if any word produces the delimiter id."""
        ids = np.array(
            self._ids(
                f" {_DELIMITER} ".encode().join([*words, b""]).decode(errors="replace")
            ),
            np.uint32,
        )
        ends = np.flatnonzero(ids == self._divider)
        if len(ends) != len(words):
            return self._one_by_one(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Encode the words, append their ids to the pool and return their packed (offset, length) entries."""
        batches = (
            self._together(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids, lengths = map(np.concatenate, zip(*batches, strict=True))
        offsets = self._used + arrays.lengths_to_offsets(lengths)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]], self._used = ids, offsets[-1]
        return offsets[:-1] << 32 | lengths

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self._by_word:
            ids, lengths = self._one_by_one(texts)
            return ids, arrays.lengths_to_offsets(lengths)

        if self._used >= _POOL_IDS:
            self._forget()
        words = _pretokenize(texts) if self._by_piece else texts.words()
        slots = (words.hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._places[slots]
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        hashes, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        new_entries = self._learn(words.spelled(misses[first_indices]))
        entries[misses] = new_entries[inverse]
        first_in_slot = arrays.run_starts(slots[misses[first_indices]])
        target_slots = slots[misses[first_indices[first_in_slot]]]
        self._hashes[target_slots], self._places[target_slots] = (
            hashes[first_in_slot],
            new_entries[first_in_slot],
        )
        lengths = entries & 0xFFFFFFFF
        return (
            self._pool[arrays.concat_ranges(entries >> 32, lengths)],
            arrays.lengths_to_offsets(lengths)[words.offsets],
        )


def sentence_end_mask(definition: str) -> np.ndarray:
    """Return a mask over the vocabulary of the token ids that end a sentence or line."""
    tokenizer = Tokenizer.from_str(definition)
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    tokens = (
        tokenizer.decode([token_id]).removesuffix(word_suffix)
        for token_id in range(tokenizer.get_vocab_size())
    )
    return np.fromiter(
        (
            token.rstrip("\"')").endswith((".", "!", "?", "。", "\n"))
            for token in tokens
        ),
        bool,
    )
