"""A BPE tokenizer with end-of-word suffixes, compiled into a deterministic finite-state transducer.

A state is the suffix of the current word whose tokenization could still change. A transition consumes one character
and emits the tokens that become final. A corpus visits only a small part of the state space, so transitions are
compiled lazily on first use.

Text is split into chunks that are processed in parallel. A chunk's state map gives the exit state and the number of
emitted tokens for each candidate entry state. A prefix scan composes the maps
(Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
"""

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

from tallyline.llm.texts import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    code_points,
    concat_ranges,
)

# The normalization and pre-tokenization steps that the transducer supports.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

# A state is encoded as the word's character class followed by its pending symbols; it is empty between words.
_LETTERS, _NUMBER, _SIGNS, _BLANK, _APOSTROPHE = "LNSBA"
_WORD_BOUNDARY_STATE = ""

# Special tokens are represented by surrogate code points, which never occur in valid text.
_FIRST_SURROGATE = 0xD800
_CODE_BITS = 21

CHUNK_CHARS = 128
_LOOKBACK_CHARS = 16
_CHUNKS_PER_BATCH = 5000
_SLOT_BITS = 22


def validate_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer lowercases, splits words as expected and has an end-of-word suffix."""
    spec = json.loads(definition)
    model = spec["model"]
    normalizer_types = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
    ]
    split_patterns = [
        step.get("pattern")
        for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if not (
        model.get("end_of_word_suffix")
        and not (
            model.get("dropout")
            or model.get("ignore_merges")
            or model.get("continuing_subword_prefix")
        )
        and normalizer_types == _NORMALIZERS
        and split_patterns == [{"Regex": _WORD_PATTERN}, None]
        and not any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only lower-casing byte-pair tokenizers that mark word ends can be compiled"
        )


class TransitionRules:
    """Computes individual transitions from the tokenizer's character classes and BPE merges."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        token_texts = (
            token.removesuffix(self._model.end_of_word_suffix)
            for token in tokenizer.get_vocab(False)
        )
        self._token_starts = {
            text[:end] for text in token_texts for end in range(1, len(text) + 1)
        }

        special_tokens = sorted(
            tokenizer.get_added_tokens_decoder().items(),
            key=lambda entry: -len(entry[1].content),
        )
        self._stand_ins = {
            token.content: chr(_FIRST_SURROGATE + i)
            for i, (_, token) in enumerate(special_tokens)
        }
        self._special_ids = {
            self._stand_ins[token.content]: token_id
            for token_id, token in special_tokens
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._stand_ins)) or '(?!)'})"
        )
        self._classify = lru_cache(1 << 16)(self._classify)
        self._merge_unfinished = lru_cache(1 << 16)(self._merge_unfinished)

    def prepare(self, text: str) -> str:
        """Replace special tokens with placeholders and normalize to NFC; neither can be done per character."""
        parts = self._special.split(text)
        parts[1::2] = map(self._stand_ins.get, parts[1::2])
        for i in range(0, len(parts), 2):
            if not unicodedata.is_normalized("NFC", parts[i]):
                parts[i] = normalizers.NFC().normalize_str(parts[i])
        return "".join(parts)

    def follow(self, state: str, character: str, emitted_ids: array) -> str:
        """Return the state after consuming ``character``, appending finalized token ids to ``emitted_ids``."""
        if character in self._special_ids:
            self._read(state, _BLANK, "", emitted_ids)
            emitted_ids.append(self._special_ids[character])
            return _WORD_BOUNDARY_STATE
        for char_class, symbols in self._classify(character):
            state = self._read(state, char_class, symbols, emitted_ids)
        return state

    def _read(
        self, state: str, char_class: str, symbols: str, emitted_ids: array
    ) -> str:
        word_class, pending = state[:1], state[1:]
        if word_class == _APOSTROPHE:
            if pending + symbols in CONTRACTIONS:
                return self._finish_word(pending + symbols, emitted_ids)
            if symbols and any(
                contraction.startswith(pending + symbols)
                for contraction in CONTRACTIONS
            ):
                return state + symbols
            state = _SIGNS + "'"
            if pending[1:]:
                state = self._read(state, _LETTERS, pending[1:], emitted_ids)
            return self._read(state, char_class, symbols, emitted_ids)
        if word_class == char_class:
            return char_class + self._settle(pending + symbols, emitted_ids)
        self._finish_word(pending, emitted_ids)
        if char_class in (_NUMBER, _BLANK):
            return self._finish_word(symbols, emitted_ids)
        return (_APOSTROPHE if symbols == "'" else char_class) + symbols

    def _finish_word(self, symbols: str, emitted_ids: array) -> str:
        if symbols:
            emitted_ids.extend([token.id for token in self._model.tokenize(symbols)])
        return _WORD_BOUNDARY_STATE

    def _settle(self, symbols: str, emitted_ids: array) -> str:
        """Emit the leading tokens that no continuation of the word can change, and return the remaining symbols.

        For any continuation, the token containing the last symbol starts at a split point whose suffix is a prefix of
        some token, and the symbols before it merge independently. Leading tokens shared by all such splits are final.
        """
        if symbols in self._token_starts:
            return symbols
        split_points = [
            i for i in range(1, len(symbols)) if symbols[i:] in self._token_starts
        ]
        finalized_ids = os.path.commonprefix(
            [self._merge_unfinished(symbols[:i]) for i in split_points]
        )
        emitted_ids.extend(finalized_ids)
        return symbols[
            sum(len(self._model.id_to_token(token_id)) for token_id in finalized_ids) :
        ]

    def _merge_unfinished(self, symbols: str) -> tuple[int, ...]:
        """Tokenize a partial word. A trailing space absorbs the end-of-word suffix and is dropped as unknown."""
        return tuple([token.id for token in self._model.tokenize(symbols + " ")])

    def _classify(self, character: str) -> list[tuple[str, str]]:
        """Return the class and byte symbols of the lowercased character, using the tokenizer's own Unicode tables."""
        pre_tokenize = self._splitter.pre_tokenize_str
        classes = []
        for lower_char in self._normalizer.normalize_str(character):
            if not (pre_tokens := pre_tokenize(lower_char)):
                classes.append((_BLANK, ""))
            elif len(pre_tokenize("a" + lower_char)) == 1:
                classes.append((_LETTERS, pre_tokens[0][0]))
            else:
                classes.append(
                    (
                        _SIGNS if len(pre_tokenize("!" + lower_char)) == 1 else _NUMBER,
                        pre_tokens[0][0],
                    )
                )
        return classes


class Transducer:
    """Stores compiled transitions in arrays for vectorized processing of many chunks.

    To bound memory, the tables are cleared and lazily rebuilt once they exceed ``max_transitions``.
    """

    def __init__(self, definition: str, max_transitions: int = 1_500_000):
        self._rules = TransitionRules(definition)
        self._max_transitions = max_transitions
        self._clear()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, bounds = self._cut(texts)
        chunk_counts = np.concatenate([counts for counts, _ in self._scan(chunks)])
        return np.add.reduceat(chunk_counts, bounds[:-1])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        chunks, bounds = self._cut(texts)
        chunk_counts, ids = [], []
        for counts, path in self._scan(chunks):
            emitting = path[self._counts.take(path) > 0]
            chunk_counts.append(counts)
            ids.append(
                np.array(self._ids, copy=False)[
                    concat_ranges(self._first_ids[emitting], self._counts[emitting])
                ]
            )
        return np.split(
            np.concatenate(ids),
            sizes_to_bounds(np.concatenate(chunk_counts))[bounds[1:-1]],
        )

    def _cut(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per chunk and each text's row bounds. Space padding terminates each text's last word."""
        prepared = [self._rules.prepare(text) for text in texts]
        sizes = np.array([len(text) // CHUNK_CHARS + 1 for text in prepared])
        return code_points(prepared, sizes * CHUNK_CHARS).reshape(
            -1, CHUNK_CHARS
        ), sizes_to_bounds(sizes)

    def _scan(self, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's token count and transition path, one batch of chunks at a time."""
        state = _WORD_BOUNDARY_STATE
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            if self._compiled > self._max_transitions:
                self._clear()
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            successors, counts, path_indices, paths = self._state_maps(
                batch, self._number(state)
            )
            successors, cumulative_counts = compose_prefixes(successors, counts)
            entry_columns = np.concatenate([[0], successors[:-1, 0]])
            path = paths[path_indices[np.arange(len(batch)), entry_columns]]
            state = self._spellings[self._targets[path[-1, -1]]]
            yield np.diff(cumulative_counts[:, 0], prepend=0), path

    def _state_maps(
        self, chunks: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, ...]:
        """Build state maps by running each chunk from every observed exit state of the previous chunk.

        A chunk's first entry state is predicted from the preceding characters and is almost always the only one.
        The first three results have a row per chunk and a column per entry state: the next chunk's column, the
        token count, and a row index into the fourth result, which holds the transition paths.
        """
        lookback_paths = self._run(
            np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -_LOOKBACK_CHARS:]
        )
        entry_states = np.concatenate(
            [[initial_state], self._targets[lookback_paths[:, -1]]]
        )
        columns, paths = [], []
        while len(active := np.flatnonzero(entry_states >= 0)):
            path = self._run(entry_states[active], chunks[active])
            exit_states, count, path_index = np.full((3, len(chunks)), -1)
            exit_states[active], count[active] = self._targets[
                path[:, -1]
            ], self._counts.take(path).sum(axis=1)
            path_index[active] = sum(map(len, paths)) + np.arange(len(active))
            columns.append((entry_states, exit_states, count, path_index))
            paths.append(path)
            entry_states = np.concatenate([[-1], exit_states[:-1]])
            for visited_states, *_ in columns:
                entry_states[entry_states == visited_states] = -1
        entries, exits, counts, path_indices = np.stack(columns, axis=-1)
        successors = (
            exits[:, :, None] == np.roll(entries, -1, axis=0)[:, None, :]
        ).argmax(axis=2)
        return successors, counts, path_indices, np.concatenate(paths)

    def _run(self, states: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's transition path from its entry state, advancing all chunks one character at a time."""
        path = np.empty(chunks.shape[::-1], np.int32)
        for position, codes in enumerate(np.ascontiguousarray(chunks.T)):
            keys = states << _CODE_BITS | codes
            slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(
                np.int64
            )
            transitions = self._slots.take(slots)
            misses = np.flatnonzero(self._keys.take(transitions) != keys)
            transitions[misses] = list(
                map(self._find, keys[misses].tolist(), slots[misses].tolist())
            )
            path[position] = transitions
            states = self._targets.take(transitions)
        return np.ascontiguousarray(path.T)

    def _find(self, key: int, slot: int) -> int:
        """Look up a transition in the hash table by linear probing, compiling it on a miss."""
        while transition := self._slots.item(slot):
            if self._keys.item(transition) == key:
                return transition
            slot = (slot + 1) % len(self._slots)
        state, code = divmod(key, 1 << _CODE_BITS)
        self._compiled += 1
        transition = self._slots[slot] = self._compiled
        ids_offset = len(self._ids)
        self._targets[transition] = self._number(
            self._rules.follow(self._spellings[state], chr(code), self._ids)
        )
        self._keys[transition], self._first_ids[transition] = key, ids_offset
        self._counts[transition] = len(self._ids) - ids_offset
        return transition

    def _number(self, state: str) -> int:
        state_id = self._numbers.setdefault(state, len(self._spellings))
        if state_id == len(self._spellings):
            self._spellings.append(state)
        return state_id

    def _clear(self) -> None:
        size = 1 << _SLOT_BITS
        self._spellings, self._numbers = [_WORD_BOUNDARY_STATE], {
            _WORD_BOUNDARY_STATE: 0
        }
        self._slots, self._first_ids = np.zeros(size, np.int32), np.zeros(
            size, np.int32
        )
        self._keys, self._targets = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._counts, self._ids = np.zeros(size, np.int16), array("I")
        # Transition 0 is the sentinel for an empty slot and matches no key.
        self._keys[0] = -1
        self._compiled = 0


def compose_prefixes(
    successors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix-scan state maps (one per row) in O(log n) steps: row ``i`` becomes the composition of maps 0 to ``i``."""
    successors = successors.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(successors):
        intermediate = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], intermediate, axis=1
        )
        stride *= 2
    return successors, counts
