"""Token ids of whole texts, encoding each distinct word only once."""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 2
# Characters of words in each of an encoder's two stores.
REMEMBERED_CHARS = 6_000_000

# White space as Unicode defines it, which is also how byte-level tokenizers split words.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token spans the place where a word ends and white space begins, so these pieces can be encoded alone.
_PIECES = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
# Where this finds nothing, splitting before single spaces and line breaks gives pieces that are as independent.
_WIDE_GAP = f"[ \n]([{_BLANK}]|\\z)"
_SPACED_WORD = re.compile(f"[ \n][^{_BLANK}]+")
# New words handed to the tokenizer as one text.
WORDS_PER_CALL = 1_000
# Bytes of text encoded at a time.
STEP_BYTES = 8_000_000


def tokenizer_file(path: str | None = None) -> bytes:
    """A tokenizer's JSON file, by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def shared_encoder(vocabulary: bytes) -> Encoder:
    """The encoder of this Python worker, with the words it has met in earlier tasks.

    Task functions arrive by value with fresh globals, so what outlives a task is kept in
    a module of its own."""
    kept = vars(sys.modules.setdefault("tickflow_worker_state", ModuleType("tickflow_worker_state")))
    key = f"encoder {zlib.crc32(vocabulary)}"
    if key not in kept:
        kept[key] = Encoder(vocabulary)
    return kept[key]


class Encoder:
    """Encodes texts with a byte-level tokenizer that does not look across words."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        ids = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(ids.values()) + 1, bool)
        # Byte-level vocabularies write a space and a line break as these letters.
        self.begins_word[[number for token, number in ids.items() if token[0] in "\u0120\u010a"]] = True
        # Words met lately, and those met before them. Frequent words move on from store to store,
        # while the many that occur once leave with the older one.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.room = REMEMBERED_CHARS

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new pieces. A call costs more than a word, so words share one text,
        in which each begins at the only token that has its space or line break."""
        words, others = [], []
        for piece in new:
            (words if _SPACED_WORD.fullmatch(piece) else others).append(piece)
        for at in range(0, len(words), WORDS_PER_CALL):
            some = words[at : at + WORDS_PER_CALL]
            ids = np.array(self._ids(["".join(some)])[0], "<u4")
            starts = np.flatnonzero(self.begins_word[ids]).tolist()
            data = ids.tobytes()
            self.known.update((w, data[4 * a : 4 * b]) for w, a, b in zip(some, starts, [*starts[1:], len(ids)]))
        self.known.update((piece, np.array(ids, "<u4").tobytes()) for piece, ids in zip(others, self._ids(others)))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if self.room < 0:
            self.known, self.older, self.room = {}, self.known, REMEMBERED_CHARS
        missing = set(pieces).difference(self.known)
        if missing:
            self.room -= sum(map(len, missing))
            met = missing & self.older.keys()
            self.known.update((piece, self.older.pop(piece)) for piece in met)
            self._learn(list(missing - met))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(self._look_up(_PIECES.findall(text or ""))), "<u4")

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null is empty. Each distinct word of a step is looked up once."""
        texts = pc.fill_null(texts, "")
        rows = max(1, int(STEP_BYTES * len(texts) / (texts.nbytes + 1)))
        for at in range(0, len(texts), rows):
            yield from self._encode_step(texts.slice(at, rows))

    def _encode_step(self, texts: pa.Array) -> Iterator[np.ndarray]:
        wide = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~wide)), "\n", " \n"), " ")
        coded = words.flatten().dictionary_encode()
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        # A text's first word has no space before it, so it gets an entry of its own.
        places = coded.indices.to_numpy().copy()
        firsts = coded.take(pa.array(bounds[:-1])).to_pylist()
        distinct = coded.dictionary
        places[bounds[:-1]] = len(distinct) + np.arange(len(firsts))
        spaced = pc.binary_join_element_wise("", distinct, " ")
        pieces = pc.if_else(pc.starts_with(distinct, "\n"), distinct, spaced).to_numpy(zero_copy_only=False)
        found = self._look_up([*pieces, *firsts])

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[places]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(found), "<u4")
        stream = ids[np.repeat(begins[places] - upto[:-1], counts) + np.arange(upto[-1])]
        plain = iter(zip(upto[bounds[:-1]].tolist(), upto[bounds[1:]].tolist()))
        for row, is_wide in enumerate(wide):
            if is_wide:
                yield self.encode(texts[row].as_py())
            else:
                start, stop = next(plain)
                yield stream[start:stop]
