"""Token ids of whole texts from the ids of their distinct words.

A tokenizer for words first splits text into runs of letters, single digits,
runs of marks and English contractions, and then looks each of these up. Here
the splitting is done for megabytes of text at once with array operations, and
only distinct words that weren't seen lately are looked up.
"""

from __future__ import annotations

import codecs
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text split at once, in characters.
STRETCH = 2 << 20
SPACE, LETTER, DIGIT, MARK = 1, 2, 3, 4
#: The tokenizer's vocabulary writes bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_RENAMED = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_NAMES = "".join(chr(b if b in _PRINTABLE else 256 + _RENAMED.index(b)) for b in range(256))


@lru_cache(maxsize=1)
def tokenizer_for(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that words are learned once."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts as the tokenizer in a file does.

    It must lower-case, split as described above and join no text across
    white space. Ids of words are kept until `limit` newer ones were used.
    """

    def __init__(self, path: str, limit: int = 50_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.kinds, self.lower = np.zeros(0x110000, np.uint8), np.zeros(0x110000, np.uint32)
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.limit = limit

    def _learn_characters(self, codes: np.ndarray) -> None:
        """Asks the tokenizer for the kind and lower case of characters, by how it splits them from others."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code in codes.tolist():
            low = self.tokenizer.normalizer.normalize_str(chr(code))
            among_letters, among_marks = len(split(f"a{low}a")), len(split(f"!{low}!"))
            self.lower[code] = ord(low)
            self.kinds[code] = SPACE if low == " " else LETTER if among_letters == 1 else MARK if among_marks == 1 else DIGIT

    def _split(self, text: str) -> tuple[np.ndarray, pa.Array]:
        """Where each word starts, and the lower-cased words (UTF-32)."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        if not kinds.all():
            self._learn_characters(np.unique(codes[kinds == 0]))
            kinds = self.kinds[codes]
        low, shown = self.lower[codes], kinds != SPACE
        first = np.append(True, kinds[1:] != kinds[:-1])[: len(kinds)]
        first |= kinds == DIGIT
        first &= shown

        # A quote that starts a run of marks joins s, t, m, d, re, ve or ll after it.
        quote = np.flatnonzero((low == ord("'")) & first)
        one, two = (np.append(low, [0, 0])[quote + i] for i in (1, 2))
        pair = ((np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
        size = np.where(pair, 2, np.isin(one, [ord(c) for c in "stmd"]))
        quote, size = quote[size > 0], size[size > 0]
        first[quote + 1] = False
        after = (quote + 1 + size)[quote + 1 + size < len(low)]
        first[after[kinds[after] == LETTER]] = True

        starts = np.append(np.flatnonzero(first[shown]), shown.sum()).astype(np.int32) * 4
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(low[shown])])
        return np.flatnonzero(first), words

    def _ids(self, word: bytes) -> bytes:
        text, _ = codecs.charmap_decode(word.decode("utf-32-le").encode(), "strict", _BYTE_NAMES)
        return array(self.dtype.char, [t.id for t in self.model.tokenize(text)]).tobytes()

    def _looked_up(self, words: list[bytes]) -> list[bytes]:
        recent, older, found = self.recent, self.older, []
        for word in words:
            ids = recent.get(word)
            if ids is None:
                ids = recent[word] = older.get(word) or self._ids(word)
            found.append(ids)
        if len(recent) > self.limit:
            self.recent, self.older = {}, recent
        return found

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and for each the place in the text where its word starts."""
        ids, places, low = [np.empty(0, self.dtype)], [np.empty(0, np.int64)], 0
        while low < len(text):
            high = len(text)
            if high - low > STRETCH:
                high = max(text.rfind(c, low, low + STRETCH) for c in " \n") + 1 or text.find("\n", low) + 1
            starts, words = self._split(text[low:high])
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            known = self._looked_up(coded.dictionary.to_pylist())
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
            flat, begins, size = np.frombuffer(b"".join(known), self.dtype), np.cumsum(sizes) - sizes, sizes[codes]
            ends = np.cumsum(size)
            ids.append(flat[np.repeat(begins[codes] - (ends - size), size) + np.arange(size.sum())])
            places.append(np.repeat(starts + low, size))
            low = high
        return np.concatenate(ids), np.concatenate(places)

    def encode(self, texts: list[bytes], last: int) -> list[np.ndarray]:
        """Ids of each text (UTF-8), followed by `last`."""
        plain, whole = [], {}
        for i, text in enumerate(t.decode(errors="replace") for t in texts):
            if any(mark in text for mark in self.special):
                whole[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
                text = ""
            # This letter alone has a lower case of two characters.
            plain.append(text if text.isascii() else unicodedata.normalize("NFC", text).replace("İ", "i̇"))
        ids, places = self._tokens("\n".join([*plain, ""]))
        bounds = np.searchsorted(places, np.cumsum([0, *(len(t) + 1 for t in plain)]))
        end = np.array([last], self.dtype)
        return [np.concatenate((whole[i] if i in whole else ids[a:b], end)) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
