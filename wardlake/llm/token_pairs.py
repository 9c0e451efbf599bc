"""Texts in the tokens of two tokenizers at once, cut where both have a token end.

``TokenPair`` encodes with a byte-level tokenizer (A) and one with word-start marks and byte fallback (B).
No token of either reaches from a letter into the space behind it, so texts are cut there into pieces
that are encoded apart. Arrow numbers the different pieces of a slice of texts; only those are encoded, many
in one call, and numpy deals their tokens out to the texts.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_MARK = "▁"
#: Pieces in one call of the encoders, which slow down on longer texts.
TOGETHER = 4000
#: How the byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes after which a space starts a new piece: no white space or control character ends with them.
_ENDS = np.ones(256, dtype=bool)
_ENDS[:33] = _ENDS[127:139] = False
_ENDS[[0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


@dataclass(frozen=True)
class Aligned:
    """Tokens of the rows of a slice: ids ``a`` and ``b`` end to end, their offsets by row, which bytes end
    tokens, the bytes' offsets by row and, if asked for, the ids of every row's groups as text."""

    a: np.ndarray
    b: np.ndarray
    a_rows: np.ndarray
    b_rows: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    bytes_rows: np.ndarray
    groups: pa.Array | None

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of overlapping tokens in order, as places in ``a`` and ``b``, and the pairs' offsets by row.

        Between two neighbouring token ends lie one A and one B token, and every overlap is one such span.
        """
        ends = np.flatnonzero(self.ends_a | self.ends_b)
        a, b = self.ends_a[ends], self.ends_b[ends]
        return np.cumsum(a) - a, np.cumsum(b) - b, np.searchsorted(ends, self.bytes_rows)

    def n_groups(self) -> np.ndarray:
        both = np.flatnonzero(self.ends_a & self.ends_b)
        return np.diff(np.searchsorted(both, self.bytes_rows))


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _marks(lengths: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size, dtype=bool)
    marks[np.cumsum(lengths) - 1] = True
    return marks


def _packed(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of an array as binary values."""
    offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``_packed`` end to end, and their offsets."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]].view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


class TokenPair:
    """Both tokenizers of a folder: the vocabulary ``byte_bpe_50k`` and ``piece_bpe_32k.model``."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        a, b = sorted(ranks, key=ranks.get), []
        for k in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(k)
            b.append(bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace(SPACE_MARK, " ").encode())
        self.b_size = len(b)
        self._bytes = [pa.array(x, pa.large_binary()) for x in (a, b)]
        self._lengths = [np.array([len(t) for t in x], dtype=np.int64) for x in (a, b)]
        self._space = self._b.piece_to_id(SPACE_MARK)
        # Every id followed by each of the marks that can come after it in a group.
        self._written = pa.array([f"{k}{mark}".encode() for k in range(max(len(a), len(b))) for mark in ",|;"], pa.large_binary())

    def _encode(self, pieces: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """[A ids, B ids] of pieces end to end, [A, B] token counts by piece, and which pieces have no tokens
        because a tokenizer changes their bytes."""
        data, offsets = _flat(pieces, np.uint8)
        text = data.tobytes().decode("utf-8", "replace")
        ids = [self._a.encode_to_numpy(text, disallowed_special=()).astype(np.int64),
               np.array([self._space] if text == " " else self._b.encode(text[1:]), dtype=np.int64)]
        counts = []
        for n, known, lengths in zip(ids, self._bytes, self._lengths, strict=True):
            sums = np.cumsum(lengths[n])
            if not len(n) or sums[-1] != len(data) or not np.array_equal(_flat(known.take(pa.array(n)), np.uint8)[0], data):
                break
            at = np.searchsorted(sums, offsets[1:])
            if not np.array_equal(sums[at], offsets[1:]):
                break
            counts.append(np.diff(at, prepend=-1))
        else:
            return ids, counts, np.zeros(len(pieces), dtype=bool)
        if len(pieces) == 1:
            return [np.empty(0, dtype=np.int64)] * 2, [np.zeros(1, dtype=np.int64)] * 2, np.ones(1, dtype=bool)
        return self._join([self._encode(pieces.slice(0, len(pieces) // 2)), self._encode(pieces.slice(len(pieces) // 2))])

    @staticmethod
    def _join(parts: list) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        ids, counts, refused = zip(*parts, strict=True)
        return [np.concatenate(x) for x in zip(*ids, strict=True)], [np.concatenate(x) for x in zip(*counts, strict=True)], np.concatenate(refused)

    def _group_texts(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
        """``a1,a2|b1;`` for the groups of every piece."""
        lengths = [known[n] for n, known in zip(ids, self._lengths, strict=True)]
        marks = [_marks(x, int(x.sum())) for x in lengths]
        both = np.flatnonzero(marks[0] & marks[1])
        place = np.concatenate([2 * np.searchsorted(both, np.flatnonzero(m)) + side for side, m in enumerate(marks)])
        order = np.argsort(place, kind="stable")  # groups in order, A before B
        place = place[order]
        last = np.append(place[1:] != place[:-1], True)
        written = self._written.take(pa.array(3 * np.concatenate(ids)[order] + last * (1 + place % 2)))
        data, offsets = _flat(written, np.uint8)
        return _packed(data, offsets[_starts(counts[0] + counts[1])])

    def align(self, texts: pa.Array, groups: bool = False) -> Aligned:
        """Tokens of a space and every text. Null and empty texts and those whose bytes a tokenizer changes have none."""
        empty = np.equal(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 0)
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        data, rows = _flat(pc.binary_join_element_wise(nothing, pc.fill_null(texts, "").cast(pa.large_string()), space), np.uint8)
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = (data[1:] == 32) & (_ENDS[data[:-1]] | (np.append([0, 0], data)[1 : len(data)] == 0xC3))
        starts[rows] = True
        bounds = np.flatnonzero(starts)
        rows = np.searchsorted(bounds, rows)
        pieces = _packed(data, bounds).dictionary_encode()
        which, pieces = pieces.indices.to_numpy(), pieces.dictionary
        # Behind a piece that ends in white space the next one may be cut differently: such are encoded one by one.
        letters, ends = _flat(pieces, np.uint8)
        joined = _ENDS[letters[ends[1:] - 1]] | (letters[ends[1:] - 2] == 0xC3)
        order = np.argsort(~joined, kind="stable")
        pieces, n = pieces.take(pa.array(order)), int(joined.sum())
        parts = [self._encode(pieces.slice(k, min(TOGETHER, n - k))) for k in range(0, n, TOGETHER)]
        parts += [self._encode(pieces.slice(k, 1)) for k in range(n, len(pieces))]
        none = [np.empty(0, dtype=np.int64)] * 2
        ids, counts, refused = self._join(parts or [(none, none, np.empty(0, dtype=bool))])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        which = place[which]
        none = empty | (np.diff(_starts(refused[which])[rows]) > 0)
        which = which[~np.repeat(none, np.diff(rows))]
        rows = _starts(np.where(none, 0, np.diff(rows)))
        chosen = pa.array(which)
        (a, a_at), (b, b_at) = (_flat(_packed(n.astype(np.int32), _starts(c)).take(chosen), np.int32) for n, c in zip(ids, counts, strict=True))
        length = self._lengths[0][a]
        written = None
        if groups:
            text, text_at = _flat(self._group_texts(ids, counts).take(chosen), np.uint8)
            written = _packed(text, text_at[rows])
        return Aligned(a, b, a_at[rows], b_at[rows], _marks(length, int(length.sum())), _marks(self._lengths[1][b], int(length.sum())),
                       _starts(length)[a_at[rows]], written)


_pairs: dict[str, TokenPair] = {}


def token_pair(folder: str) -> TokenPair:
    """This worker's tokenizers of a folder, kept between tasks."""
    if folder not in _pairs:
        _pairs[folder] = TokenPair(folder)
    return _pairs[folder]
