"""Pattern packing: every id placed once, in hardly more sequences than the ids fill."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import odd_rows
from tunedata.llm import pattern_packing
from tunedata.llm.token_ids import LoneWordEncoder, read_tokenizer


@pytest.fixture(scope="module")
def lone_words_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoder_matches_the_library_on_random_text(lone_words_json):
    tokenizer, encoder = Tokenizer.from_str(lone_words_json), LoneWordEncoder(lone_words_json)
    draw = random.Random(1)
    texts = ["".join(draw.choice("aAbSstl \n\t.,'|!)%_é漢ɐª😀0\x00İÉ́ć") for _ in range(draw.randint(0, 40))) for _ in range(4000)]
    texts += ["x<|endoftext|> y", "DON'T re'Ve", "a" * 500]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def _check_packs(histogram, size):
    packs = pattern_packing.fit_packs(histogram, size)
    used = Counter()
    for count, lengths in packs:
        assert count > 0 and sum(lengths) <= size
        for length in lengths:
            used[length] += count
    assert used == Counter(histogram)
    return sum(count for count, _ in packs), -(-sum(n * k for n, k in histogram.items()) // size)


def test_packs_use_every_piece_and_waste_little():
    draw = random.Random(2)
    for most, pieces in ((4096, 200_000), (4096, 300), (3000, 50_000)):
        histogram = Counter(min(int(draw.lognormvariate(6, 1.2)) + 1, most) for _ in range(pieces))
        packs, least = _check_packs(histogram, 4096)
        assert packs <= 1.001 * least + 1
    assert _check_packs({}, 4096) == (0, 0)
    assert _check_packs({2049: 7}, 4096)[0] == 7
    assert _check_packs({4096: 3, 1: 5}, 4096)[0] == 4


def test_every_fitted_pattern_fills_a_sequence():
    lengths = np.arange(1, 65)
    patterns = pattern_packing.patterns_of(lengths, 64)
    filled = np.where(patterns >= 0, lengths[patterns], 0).sum(1)
    assert (filled == 64).all() and len(patterns) > 100
    counts = np.bincount(patterns[patterns >= 0], minlength=64).astype(float)  # each pattern once
    repeats = pattern_packing.fit_counts(patterns, lengths, counts)
    have = np.bincount(patterns[patterns >= 0], np.repeat(repeats, (patterns >= 0).sum(1)), 64)
    assert (repeats >= 0).all() and np.abs(have - counts).sum() < 0.02 * counts.sum()


def test_every_document_is_placed(docs, empty, lone_words_json):
    tokenizer = Tokenizer.from_str(lone_words_json)
    named = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = pattern_packing.pack_by_patterns(named, lone_words_json, max_tokens=64, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    for doc_id, text, *_ in odd_rows()[:-2]:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [i for p in pieces for i in p.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [(p.piece, p.start) for p in pieces] == [(k, 64 * k) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    sizes = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in odd_rows()]
    assert pattern_packing.pack_by_patterns(docs, lone_words_json).count() == sum(-(-n // 4096) for n in sizes)
    assert pattern_packing.pack_by_patterns(empty, lone_words_json).count() == 0
