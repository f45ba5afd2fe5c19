"""Byte-pair encoding in independent fragments, and decoding.

Two neighbouring bytes that occur next to each other inside no token of the
vocabulary can never end up in one token, so every text may be cut between them
for certain. The fragments are encoded on their own and their ids joined.
Fragments repeat far more often than texts do, so most are looked up, and a
very long text is never handed to the encoder whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orrery.functions import ship_by_value
from orrery.llm.shingles import IS_SPACE, utf8_slices, word_bounds

#: Fragments remembered by one Python worker; the memory starts anew when full.
REMEMBERED = 250_000
#: Longer fragments are encoded but not remembered.
LONG_FRAGMENT = 64
#: Words joined for one call of the tokenizer.
WORDS_AT_ONCE = 5000
#: How tokenizers with word ends commonly part a lower-cased text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(other)) for b in range(256)]


class FragmentEncoder:
    """Encodes texts by fragments, for tokenizers that drop white space and never look across it.

    Words are such fragments. Where the tokenizer is known to part letters,
    digits and marks (``WORD_PATTERN``), words are cut there too, so that a word
    is met again whatever mark follows it.

    Made on the Spark driver from a tokenizer's JSON description and broadcast;
    each Python worker builds its tokenizer once and keeps its memory of
    fragments over all its tasks.
    """

    def __init__(self, description: str):
        self.description = description
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"description": self.description, "tokenizer": None}

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(self.description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self._learn_boundaries()

    def _learn_boundaries(self) -> None:
        parts = json.loads(self.description)
        self.certain = np.zeros((256, 256), dtype=bool)
        self.ends_word = None
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps[0].get("pattern") != {"Regex": WORD_PATTERN}:
            return
        kinds = np.array([0 if b > 127 or IS_SPACE[b] or chr(b) == "'" else 1 + chr(b).isalpha() + 2 * chr(b).isdigit() for b in range(256)])
        self.certain = (kinds[:, None] != kinds) & (kinds[:, None] > 0) & (kinds > 0)
        for token in parts["added_tokens"]:
            own = np.frombuffer(token["content"].encode(), np.uint8)
            self.certain[own[:-1], own[1:]] = False
        suffix = parts["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        if suffix and all(c + suffix in vocabulary for c in byte_characters()):
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def largest_id(self) -> int:
        if self.tokenizer is None:
            self._start()
        return max(self.tokenizer.get_vocab(with_added_tokens=True).values())

    def _fragments(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every fragment, and the text it belongs to."""
        starts, ends, _ = word_bounds(data, bounds)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = self.certain[data[:-1], data[1:]]
        cut[bounds] = False
        cuts = np.flatnonzero(cut)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(bounds, starts, side="right") - 1

    def _encode_each(self, fragments: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words of letters alone in one go.

        Each gives one token that ends a word, or more if normalising it makes
        other characters than letters. If there are more in all, each word is encoded on its own.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            return self._encode_each(words)
        raw, ends = ids.tobytes(), ends.tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_new(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        texts = [f.decode() for f in fragments]
        if self.ends_word is None:
            return dict(zip(fragments, self._encode_each(texts)))
        words = [t for t in texts if t.isalpha()]
        others = [t for t in texts if not t.isalpha()]
        ids = self._encode_each(others)
        for at in range(0, len(words), WORDS_AT_ONCE):
            ids += self._encode_words(words[at : at + WORDS_AT_ONCE])
        return {t.encode(): i for t, i in zip(others + words, ids)}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        if self.tokenizer is None:
            self._start()
        for data, bounds in utf8_slices(texts):
            if not len(data):
                yield from [np.empty(0, np.uint32)] * (len(bounds) - 1)
                continue
            starts, ends, text_of = self._fragments(data, bounds)
            distinct, picks = distinct_ranges(data, starts, ends)
            if len(self.known) > REMEMBERED:
                self.known = {}
            new = self._encode_new([f for f in distinct if f not in self.known])
            self.known |= new
            ids = list(map(self.known.__getitem__, distinct))
            for f in new:
                if len(f) > LONG_FRAGMENT:
                    del self.known[f]
            joined, token_ends = repeated_ranges(ids, picks)
            first = np.searchsorted(text_of, np.arange(len(bounds)))
            at = token_ends[first].tolist()
            for a, b in zip(at, at[1:]):
                yield joined[a:b]


def distinct_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct values of byte ranges that follow each other without overlap, and which of them each range has."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    if offsets[-1] < len(data):
        change = np.zeros(len(data) + 1, dtype=np.int8)
        change[starts] += 1
        change[ends] -= 1
        data = data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    _, offsets, values = coded.dictionary.buffers()
    at = np.frombuffer(offsets, np.int64)[: len(coded.dictionary) + 1].tolist()
    raw = values.to_pybytes() if values else b""
    return [raw[a:b] for a, b in zip(at, at[1:])], coded.indices.to_numpy()


def repeated_ranges(ids: list[bytes], picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ids joined, and where each one starts, with the end of the last."""
    flat = np.frombuffer(b"".join(ids), np.uint32)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    begins = np.cumsum(sizes) - sizes
    own = sizes[picks]
    at = np.zeros(len(picks) + 1, dtype=np.int64)
    np.cumsum(own, out=at[1:])
    return flat[np.repeat(begins[picks] - at[:-1], own) + np.arange(at[-1])], at


class ByteLevelCodec(FragmentEncoder):
    """Encodes and decodes with a byte-level BPE tokenizer, cutting texts at certain boundaries.

    The tokenizer first splits texts by a pattern. It looks ahead only behind
    white space, and takes an apostrophe and letters for a suffix only where no
    other mark stands before it. So no cut is made behind white space, nor
    between a mark and an apostrophe. Everywhere else, encoding the pieces
    equals encoding the whole.
    """

    def __init__(self, description: str):
        super().__init__(description)
        parts = json.loads(description)
        splitter = parts["pre_tokenizer"]
        if parts["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("a byte-level tokenizer without normaliser or added spaces is needed")

    def _learn_boundaries(self) -> None:
        self.ends_word = None
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            known = all(c in byte_of for c in token)
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if known else token.encode()
        self.certain = np.ones((256, 256), dtype=bool)
        for token in self.bytes_of:
            own = np.frombuffer(token, np.uint8)
            self.certain[own[:-1], own[1:]] = False
        self.certain[:, 0x80:0xC0] = False  # inside a character
        self.certain[:33] = False  # behind white space
        marks = [b for b in range(33, 128) if not chr(b).isalnum()]
        self.certain[marks, ord("'")] = False
        self.certain[0x80:, ord("'")] = False

    def _fragments(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cut = self.certain[data[:-1], data[1:]]
        # White space outside ASCII ends in a byte from 0x80 on. Only letters of two bytes that start from 0xC3 on
        # are told from it here; behind other such characters the text stays whole.
        wide = np.flatnonzero(cut & (data[:-1] >= 0x80))
        lead = data[wide - 1]
        cut[wide[(lead < 0xC3) | (lead >= 0xE0)]] = False
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[1:-1] = cut
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        return starts, ends, np.searchsorted(bounds, starts, side="right") - 1

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that make no character become U+FFFD."""
        if self.tokenizer is None:
            self._start()
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


ship_by_value(__name__)
