"""Very long items and texts. All texts are made up for the test."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gradwise.llm.decontamination import find_leaks, without_leaks
from gradwise.llm.packing import pack_documents
from gradwise.llm.toxicity import GAP, maximal_segments


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgimnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_long_items_are_scored_as_a_whole(spark):
    item = prose(1, 500) + " the"
    words = item.split()
    part = " ".join(words[:250])  # half of the item, and a little less than half its score
    edited = " ".join(w for i, w in enumerate(words) if i % 9)
    texts = [(1, "the clean text"), (2, "another text of the day " * 40), (3, prose(2, 30) + " " + item), (4, part), (5, edited + " end"), (6, None), (7, " ".join(words[250:] + words[:250]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, prose(3, 1200)), (2, "")], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {3, 5, 7}
    assert (found[3].score, found[3].start, found[3].end) == (1.0, 30, 531)
    assert 0.7 < found[5].score < 0.9
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [1, 2, 4, 6]


def test_long_white_space_is_packed_whole(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "a" + " " * 1_000_000 + "b", 2: "\n" * 400_000, 3: "short", 4: prose(4, 3000)}
    pieces = {}
    for r in pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_segments_of_a_long_text_match_all_runs():
    rng = random.Random(9)
    for _ in range(200):
        at = sorted(rng.sample(range(60), 12))
        scores = [rng.choice([0.5, 1.0, 2.0, 7.0]) for _ in at]
        line = [-GAP] * 61
        for p, s in zip(at, scores):
            line[p] = s

        def split(low, high):  # the best run, then what lies on either side of it
            runs = [(sum(line[a : b + 1]), a - b, -a, a, b) for a in range(low, high) for b in range(a, high)]
            if not runs or max(runs)[0] <= 0:
                return []
            total, _, _, a, b = max(runs)
            return [*split(low, a), (total, a, b), *split(b + 1, high)]

        got, want = maximal_segments(at, scores), split(0, 61)
        assert sum(s for s, _, _ in got) == pytest.approx(sum(s for s, _, _ in want))
        assert max(s for s, _, _ in got) == pytest.approx(max(s for s, _, _ in want))
    started = time.process_time()
    assert len(maximal_segments(list(range(0, 100_000_000, 1000)), [1.0] * 100_000)) == 100_000
    assert time.process_time() - started < 5
