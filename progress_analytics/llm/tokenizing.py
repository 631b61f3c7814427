"""Exact byte-level BPE encoding with a memory of words already encoded.

Byte-level BPE splits a text before it merges: a white-space character between
two other characters always starts a new piece.  So a text's ids are those of
its words in a row, and most words have been seen before.  Texts with runs of
white space, where this doesn't hold, are encoded as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered before the older half is dropped; it only bounds memory.
REMEMBERED = 500_000
JOINED = 500


class WordEncoder:
    """Encodes texts with the tokenizer stored in ``path``.

    Words are kept with a leading newline if they follow one, else without the
    space before them.  Strings that name special tokens are ordinary text.
    With ``spans`` it remembers where a word's tokens begin and end instead of
    their ids.
    """

    def __init__(self, path: str, spans: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.with_spans = spans
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {m: np.array(self.tokenizer.encode(m).ids, "<u4").tobytes() for m in ",."}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [self._ids(text, words) for text, words in zip(texts, self._words(texts), strict=True)]

    def spans(self, texts: list[str]) -> list[np.ndarray]:
        """First character and the one after the last of each token, a row per token."""
        return [self._spans(text, words) for text, words in zip(texts, self._words(texts), strict=True)]

    def _ids(self, text: str, words: list[str]) -> bytes:
        try:
            return b"".join(map(self.recent.__getitem__, words))[4:]  # less the newline put in front
        except KeyError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _spans(self, text: str, words: list[str]) -> np.ndarray:
        try:
            found = list(map(self.recent.__getitem__, words))
        except KeyError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, np.int32).reshape(-1, 2)
        sizes = np.fromiter((len(w) + (w[0] != "\n") for w in words), np.int32, len(words))
        begins = np.cumsum(sizes, dtype=np.int32) - sizes - 1
        tokens = np.fromiter(map(len, found), np.int64, len(found)) // 8
        return (np.frombuffer(b"".join(found), np.int32).reshape(-1, 2) + np.repeat(begins, tokens)[:, None])[1:]

    def _words(self, texts: list[str]) -> list[list[str]]:
        """The words of each text behind an added newline; makes sure that they are known."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        rows = [("\n" + text).replace("\n", " \n").split(" ")[1:] for text in texts]
        new = set().union(*rows).difference(self.recent)
        back = new.intersection(self.older)
        self.recent.update((word, self.older[word]) for word in back)
        new -= back
        # A comma or full stop behind letters is a token of its own.
        stems = {word: word[:-1] for word in new if word[-1:] in self.marks and word[:-1].isalpha()}
        new.difference_update(stems)
        new.update(stem for stem in stems.values() if stem not in self.recent)
        self._learn(new)
        for word, stem in stems.items():
            self.recent[word] = self._with_mark(stem, word[-1])
        return rows

    def _with_mark(self, stem: str, mark: str) -> bytes:
        if self.with_spans:
            end = len(stem) + 1
            return self.recent[stem] + np.array([end, end + 1], np.int32).tobytes()
        return self.recent[stem] + self.marks[mark]

    def _learn(self, new: set[str]) -> None:
        chunks = {}
        for word in new:
            chunk = word if word[:1] == "\n" else " " + word
            if len(chunk) > 1 and not chunk[1].isspace() and not chunk[-1].isspace():
                chunks[word] = chunk
        self._encode(list(chunks), list(chunks.values()))

    def _encode(self, words: list[str], chunks: list[str]) -> None:
        groups = range(0, len(chunks), JOINED)
        joined = self.tokenizer.encode_batch(
            ["".join(chunks[i : i + JOINED]) for i in groups], add_special_tokens=False
        )
        for i, encoded in zip(groups, joined, strict=True):
            begins = np.cumsum([0, *map(len, chunks[i : i + JOINED])], dtype=np.int32)
            offsets = np.array(encoded.offsets, np.int32)
            cuts = np.searchsorted(offsets[:, 0], begins)
            if self.with_spans:
                values = offsets - np.repeat(begins[:-1], np.diff(cuts))[:, None]
            else:
                values = np.array(encoded.ids, "<u4")
            data, size = values.tobytes(), values.nbytes // len(values)
            self.recent.update(
                (word, data[size * a : size * b])
                for word, a, b in zip(words[i : i + JOINED], cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)
            )


@lru_cache(maxsize=2)
def word_encoder(path: str, spans: bool = False) -> WordEncoder:
    """One encoder per Python worker, shared by its tasks."""
    return WordEncoder(path, spans)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
