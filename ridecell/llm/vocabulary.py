"""Token ids of texts, looked up by white-space separated chunk."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

_LONG_CHUNK = 64


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ChunkIds(dict):
    """Ids (little-endian uint32 bytes) of a chunk of text without blanks.

    Only for tokenizers that drop white space and never join what it separates;
    others are refused.  A worker keeps a bounded number of chunks between
    tasks, since most of a corpus repeats a small vocabulary.
    """

    #: as many as a dictionary of 2 ** 20 places holds; one more would double it, and hold both while it grows
    kept = (2 << 20) // 3

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" it's \n 42.\tYes ") != ids("it's") + ids("42.") + ids("Yes"):
            raise ValueError(f"{path}: this tokenizer keeps white space, so texts can't be cut at it")
        # Latin letters as the model sees them, for tokenizers that lower their case
        folds = ids("\u00c9B,") == ids("\u00e9b") + ids(",")
        letters = [c for c in map(chr, range(97, 0x130)) if c.isalpha() and c.islower()] if folds else []
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def _ids(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, chunk: str) -> bytes:
        ids = self._latin(chunk) if self.letters and len(chunk) > 1 and max(chunk) < "\u0130" else None
        if ids is None:
            ids = self._ids(chunk)
        if len(chunk) <= _LONG_CHUNK:
            if len(self) >= self.kept:
                self.clear()
            self[chunk] = ids
        return ids

    def _latin(self, chunk: str) -> bytes | None:
        """Ids of a Latin word, perhaps with a comma or full stop, from those of its lower-case form."""
        if chunk[-1] in ",." and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1]]
        if not chunk.isalpha():
            return None
        lower = chunk.lower()
        if lower != chunk:
            return self[lower]
        return self._packed([token.id for token in self.model.tokenize(chunk.translate(self.letters))])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as the tokenizers library gives them without added special tokens."""
        return b"".join(map(self.__getitem__, chunks(text)))


def chunks(text: str | None) -> list[str]:
    """Parts of a text between spaces and line ends (null: none)."""
    return text.replace("\n", " ").split(" ") if text else []


class ChunkCounts(ChunkIds):
    """Number of ids of a chunk; the ids themselves are not kept."""

    kept = 1 << 20

    @staticmethod
    def _packed(ids: list[int]) -> int:
        return len(ids)


@lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's cache for one tokenizer file."""
    return ChunkIds(path)


@lru_cache(maxsize=1)
def chunk_counts(path: str) -> ChunkCounts:
    """The worker's counts for one tokenizer file."""
    return ChunkCounts(path)
