"""Token ids of whole texts with a public tokenizer, one encoder call per new word.

The word-level tokenizers used here split at white space, so a text's ids are its words' ids in order.
Texts are worked through in slices. Arrow splits a slice into words and numbers the different ones; only
those are looked up, and the slice's ids are then gathered with numpy. Each Python worker remembers the
ids of about ``MEMO_WORDS`` words and sends unseen ones to the ``tokenizers`` library, many at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_WORDS = 1_000_000
SLICE_BYTES = 4 << 20
END_ID = 1
#: A letter and the punctuation mark after it, which the tokenizers encode apart.
_LETTER_MARK = r"([a-z])([!-/:-@\[-`{-~])"


def default_tokenizer() -> str:
    """Path of the word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts without special tokens, exactly as one library call on the whole text does.

    For tokenizers that lower-case, drop white space and split letters from punctuation.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer.from_file(path)  # for a-z, where only the split at spaces is left to do
        self._letters.normalizer = None
        self._letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._ends = np.zeros(self._whole.get_vocab_size(with_added_tokens=True), dtype=bool)
        for token, number in self._whole.get_vocab().items():
            self._ends[number] = token.endswith("</w>")
        self._memo: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Each word's ids as little-endian uint32 bytes; words of letters run together, others one by one."""
        texts = [w.decode("utf-8", "replace") for w in words]
        found: dict[bytes, bytes] = {}
        plain = [t.isascii() and t.isalpha() and t.islower() for t in texts]
        for tokenizer, chosen in ((self._letters, [k for k, p in enumerate(plain) if p]),
                                  (self._whole, [k for k, p in enumerate(plain) if not p and texts[k].isalpha()])):
            for first in range(0, len(chosen), 1000):
                part = chosen[first : first + 1000]
                run = tokenizer.encode_batch_fast([" ".join([texts[k] for k in part])], add_special_tokens=False)[0]
                ids = np.array(run.ids, dtype="<u4")
                ends = np.flatnonzero(self._ends[ids]) + 1
                if len(ends) == len(part) and ends[-1] == len(ids):
                    ends = (4 * ends).tolist()
                    coded = ids.tobytes()
                    found.update((words[k], coded[a:b]) for k, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))
        for word, text in zip(words, texts, strict=True):
            if word not in found:
                found[word] = np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return found

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """The ids of different words, from memory where it has them."""
        found = list(map(self._memo.get, words))
        if new := self._encode([w for w, ids in zip(words, found, strict=True) if ids is None]):
            found = [new[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
            if len(self._memo) + len(new) > MEMO_WORDS:
                self._memo.clear()
            self._memo.update(new)
        return found

    def encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, each text closed by ``END_ID``, and the texts' offsets."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are matched before anything else
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), _LETTER_MARK, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        rows = split.offsets.to_numpy().astype(np.int64)
        rows -= rows[0]
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        table = pa.array([*self._look_up(different), END_ID.to_bytes(4, "little")], pa.large_binary())
        coded = table.take(pa.array(np.insert(words.indices.to_numpy(), rows[1:], len(different))))
        _, offsets, ids = coded.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[rows + np.arange(len(rows))] // 4
        return np.frombuffer(ids, dtype="<u4")[: offsets[-1]], offsets


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded_slices(column: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, row offsets into them) for consecutive rows of a text column; null is empty."""
    own = encoder(path)
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield (first, *own.encode_slice(column.slice(first, last - first)))
        first = last
