"""Token ids of whole texts, each distinct run of letters tokenised once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keyfold.llm.arrays import Block

#: Runs kept by a worker before it starts anew.
MOST_RUNS = 500_000

_SPACE, _LETTER, _APOSTROPHE, _OTHER, _WIDE = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[128:] = _WIDE
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[39] = _APOSTROPHE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokenizer_json(path: str | None = None) -> str:
    """The definition of a tokenizer file, by default that of words in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Ids as the tokenizer gives them for whole texts, without special tokens added.

    It is meant for lower-case tokenizers that drop white space, split letters from
    other characters and mark the last token of a word: there the ids of a text
    are those of its parts, cut at spaces and between ASCII letters and other
    ASCII characters.  Texts repeat such parts, so each is tokenised once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encoded(self, runs: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]

    def _learn(self, runs: list[bytes]) -> None:
        texts = [r.decode() for r in runs]
        alone = [i for i, t in enumerate(texts) if not t.isalpha()]
        words = [i for i, t in enumerate(texts) if t.isalpha()]
        found: dict[int, np.ndarray] = {}
        # Words of letters only are cheaper in one text, where each ends with a marked token.
        for part in (words[i : i + 1000] for i in range(0, len(words), 1000)):
            ids = self._encoded([" ".join(texts[i] for i in part)])[0]
            stops = np.flatnonzero(self.last[ids]) + 1
            if len(stops) == len(part):
                found |= zip(part, np.split(ids, stops[:-1]))
            else:
                alone += part
        found |= zip(alone, self._encoded([texts[i] for i in alone]))
        new = [found[i] for i in range(len(runs))]
        self.known |= zip(runs, range(len(self.known), len(self.known) + len(runs)))
        self.ids = np.concatenate([self.ids, *new])
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(x) for x in new])]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which bytes begin a part."""
        kind = _KIND[data]
        left, right = kind[:-1], kind[1:]
        cut = np.ones(len(data), bool)
        cut[1:] = (left == _SPACE) | ((left == _LETTER) & ((right == _OTHER) | (right == _APOSTROPHE))) | ((left == _OTHER) & (right == _LETTER))
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                cut[at + 1 : at + len(token)] = False
                at = raw.find(token, at + len(token))
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return cut & (kind != _SPACE)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts one after the other, and where each text begins and ends in them."""
        if len(self.known) > MOST_RUNS:
            self._clear()
        begins = np.flatnonzero(self._cuts(block.data, block.offsets)) if len(block.data) else np.zeros(0, np.int64)
        solid = _KIND[block.data] != _SPACE
        place = np.r_[0, np.cumsum(solid)]
        offsets = np.r_[place[begins], place[-1]].astype(np.int32)
        runs = pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[block.data[solid]])]).dictionary_encode()
        distinct = runs.dictionary.to_pylist()
        if new := [r for r in distinct if r not in self.known]:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[runs.indices.to_numpy()]
        sizes = self.ends[number + 1] - self.ends[number]
        before = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.ends[number] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.searchsorted(begins, block.offsets)]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that they share what it has learned."""
    return WordTokenizer(definition)
