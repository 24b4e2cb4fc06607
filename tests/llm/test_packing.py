"""Token ids equal those of the tokenizer, and packing loses none of them."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyfold.llm.arrays import blocks
from keyfold.llm.packing import Packer, Piece, packed
from keyfold.llm.tokens import WordTokenizer, tokenizer_json

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts around the places where words are cut.
TRICKY = [
    None, "", " ", "It's don'ts 'tis o'clock '", "a1b22c", "x..y--z'", "Straße“quoted”. É.é", "áb é. İstanbul KK;;",
    "one<|endoftext|>two <|ENDOFTEXT|> ..<|startoftext|>é<|endoftext|>", "\x1c\x85  tail", "漢字かな交じり 12３", "'S 's'S 'Re're", "word " * 5000,
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def words():
    return WordTokenizer(tokenizer_json(PATH))


def ids_of(words, texts, size=1 << 22):
    out = []
    for block in blocks(pa.array(texts, pa.string()), size):
        ids, at = words.encode(block)
        out += [x.tolist() for x in np.split(ids, at[1:-1])]
    return out


def test_ids_of_tricky_texts(plain, words):
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in TRICKY]
    assert ids_of(words, TRICKY) == want
    assert ids_of(words, TRICKY, 1) == want


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aZs'tdm .,1<|>é\n"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=5))
def test_ids_of_any_text(plain, words, texts):
    assert ids_of(words, texts) == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60), st.integers(1, 64), st.integers(1, 9))
def test_sequences_are_full_or_powers_of_two(sizes, capacity, classes):
    packer, rows = Packer(capacity, classes, 0), []
    for doc, size in enumerate(sizes):
        rows += packer.add(Piece(doc, 0, np.arange(size, dtype="<u4"), size))
    check(rows + packer.finish(), dict(enumerate(sizes)), capacity)


def check(rows, sizes, capacity):
    by_doc, by_sequence = {}, {}
    for doc, start, length, ids, doc_tokens, sequence, offset in rows:
        assert length == len(ids) // 4 > 0 and doc_tokens == sizes[doc]
        by_doc.setdefault(doc, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for spans, whole in [(by_doc[d], n) for d, n in sizes.items()] + [(s, None) for s in by_sequence.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == whole if whole else end == capacity or (end < capacity and end.bit_count() == 1)


def test_packed_documents_can_be_put_together_again(odd_texts, no_texts, plain):
    rows = packed(odd_texts.repartition(3), classes=5, capacity=512).collect()
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    want = {i: [*plain.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    check([tuple(r) for r in rows], {i: len(x) for i, x in want.items()}, 512)
    got = {}
    for r in sorted(rows, key=lambda r: r.start):
        got[r.id] = got.get(r.id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert got == want
    assert packed(no_texts).count() == 0
