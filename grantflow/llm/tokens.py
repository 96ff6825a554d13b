"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Corpora repeat their words, so texts are cut where a tokenizer never joins
(before white space, between letters and punctuation), each distinct piece of a
batch is encoded once, and the worker remembers the ids of pieces in use. That
is valid for byte-pair tokenizers that split text into words first, which
``TokenEncoder`` probes; any other tokenizer encodes the texts as they are.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantflow.llm.words import text_bytes

#: When a worker has so many pieces in use, those not met again by the next time are forgotten.
REMEMBERED = 200_000
_TOGETHER = 200
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Kinds of bytes; what is none of these (most non-ASCII characters) is never cut.
_SPACE, _BREAK, _LETTER, _MARK, _DIGIT = range(1, 6)
_PROBE = ("Zq kx's (KX), it's 12.5%.\n\nÉlan  vif; \t x\n y ’tis «ça» 'quoted' a--b c_d 3rd   z  w = ≠ ≠ <b>né</b>, "
          "naïve×2 ÷ œuvre.  End \n")


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[[9, 10, 11, 12, 13]] = _BREAK
    kinds[32] = _SPACE
    kinds[33:127] = _MARK
    kinds[[39, *range(48, 58)]] = _DIGIT  # an apostrophe can belong to the letters after it
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    return kinds


def _cut_rules() -> tuple[np.ndarray, np.ndarray]:
    """Whether to cut between two kinds (8 * first + second), and whether to do so if text follows them."""
    always, before_text = np.zeros(64, bool), np.zeros(64, bool)
    for text in (_LETTER, _MARK, _DIGIT):
        always[[8 * text + _SPACE, 8 * text + _BREAK, 8 * _BREAK + text]] = True
    always[[8 * _LETTER + _MARK, 8 * _MARK + _LETTER]] = True
    before_text[[8 * a + b for a in (_SPACE, _BREAK) for b in (_SPACE, _BREAK)]] = True
    return always, before_text


_KINDS = _kinds()
_ACCENTED = np.ones((3, 256), bool)
_ACCENTED[[0, 0, 1], [0x97, 0xB7, 0xB0]] = False
_ALWAYS, _BEFORE_TEXT = _cut_rules()


def piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces of the rows under ``ends`` begin, in UTF-8 bytes."""
    kinds = _KINDS[data]
    # Accented Latin letters are two bytes from 0xC3 to 0xC5 on, but for the signs for times and divided;
    # the capital I with a dot becomes two characters in lower case.
    lead = np.flatnonzero((data[:-1] - np.uint8(0xC3)) < 3)
    lead = lead[_ACCENTED[data[lead] - np.uint8(0xC3), data[lead + 1]]]
    kinds[lead] = kinds[lead + 1] = _LETTER
    pairs = 8 * kinds[:-1] + kinds[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _ALWAYS[pairs]
    spaces = np.flatnonzero(_BEFORE_TEXT[pairs[:-1]]) + 1
    kinds[ends[:-1][ends[:-1] < len(data)]] = 0  # the next row is no text that follows
    cut[spaces] = kinds[spaces + 1] >= _LETTER
    cut[ends] = True
    return np.flatnonzero(cut[:-1])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes Arrow string columns; the result equals ``encode(text, add_special_tokens=False)`` per text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._marks = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        capital, small, whole = self._ids(["ZQX", "zqx", _PROBE])
        self._lower = capital == small
        data = np.frombuffer(_PROBE.encode(), np.uint8)
        starts = [*piece_starts(data, np.array([0, len(data)])).tolist(), len(data)]
        pieces = self._ids([data[a:b].tobytes().decode() for a, b in zip(starts, starts[1:])])
        self.by_piece = whole == [i for p in pieces for i in p]
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Words behind a space stay apart, so many of them share a call."""
        known = self._known
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        other = [p for p in pieces if not (p[0] == " " and p[1:].isalpha())]
        for at in range(0, len(words), _TOGETHER):
            part = words[at:at + _TOGETHER]
            encoded = self._tokenizer.encode("".join(part), add_special_tokens=False)
            ids, word = np.array(encoded.ids, np.uint32), np.array(encoded.word_ids, np.int64)
            cuts = np.flatnonzero(np.diff(word)) + 1
            if len(ids) and len(cuts) + 1 == len(part):
                data, ends = ids.tobytes(), [0, *(4 * cuts).tolist(), 4 * len(ids)]
                known.update(zip(part, [data[a:b] for a, b in zip(ends, ends[1:])]))
            else:
                other += part
        for at in range(0, len(other), 1000):
            part = other[at:at + 1000]
            known.update((c, np.array(i, np.uint32).tobytes()) for c, i in zip(part, self._ids(part)))

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known, self._before = {}, self._known
        known, before = self._known, self._before
        missing = [p for p in pieces if p not in known]
        if missing:
            known.update((p, before[p]) for p in missing if p in before)
            self._learn([p for p in missing if p not in before])
        return list(map(known.__getitem__, pieces))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32) and the offsets of the texts; NULL is empty."""
        column = column.cast(pa.large_string()).fill_null("")
        whole = np.zeros(len(column), bool)
        if self.by_piece:
            for mark in self._marks:  # added tokens may hold white space or letters to lower-case
                whole |= pc.match_substring(column, mark, ignore_case=True).to_numpy(zero_copy_only=False)
        else:
            whole[:] = True
        if whole.all():
            parts = self._ids(column.to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
            return np.array([i for p in parts for i in p], np.uint32), offsets
        if whole.any():
            pieces = [self.encode(column.slice(i, 1)) if w else None for i, w in enumerate(whole)]
            rest, ends = self.encode(column.filter(pa.array(~whole)))
            there = iter(np.split(rest, ends[1:-1]))
            found = [p[0] if p else next(there) for p in pieces]
            return np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)
        data, ends = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), ends.astype(np.int64)
        starts = piece_starts(data, ends)
        letters = data.tobytes().translate(_LOWER) if self._lower else data.tobytes()
        codes = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))),
                                                 pa.py_buffer(letters)).dictionary_encode()
        values = self._ids_of(codes.dictionary.to_numpy(zero_copy_only=False).tolist())
        table = np.frombuffer(b"".join(values), np.uint32)
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // 4
        first = np.cumsum(lengths) - lengths
        code = codes.indices.to_numpy(zero_copy_only=False)
        per_piece = lengths[code]
        upto = np.concatenate([[0], np.cumsum(per_piece)])
        at = np.repeat((first[code] - upto[:-1]).astype(np.int32 if upto[-1] < 1 << 31 else np.int64), per_piece)
        at += np.arange(len(at), dtype=at.dtype)
        ids = table[at]
        return ids, upto[np.searchsorted(starts, ends)]


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]
