import re

import numpy as np
import pytest

from paylens.llm.decontamination import contamination
from paylens.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(text, items, window=13):
    mine, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(window, len(theirs))
        for i in range(len(theirs) - size + 1 if size else 0):
            for at in range(len(mine) - size + 1):
                if mine[at : at + size] == theirs[i : i + size]:
                    hit.update(range(at, at + size))
                    if item is not None:
                        found.add(str(item))
    return len(mine), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [32 << 20, 300])
def test_equals_comparing_every_window(spark, rng, block_bytes):
    vocabulary = ["the", "Of", "é", "10", "wörter", "of", "a-b"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 13, 14, 30])))) for i in range(2, 14)]
    items += [(10, items[0][1]), (None, " ".join(rng.choices(vocabulary, k=20))), (3, None), (4, "..."), (2, items[5][1])]
    texts = [None, "", "...", items[3][1], "x" * 5000]
    for _ in range(60):
        parts = [rng.choice(items)[1] or "" for _ in range(rng.randrange(3))]
        parts += [" ".join(rng.choices([*vocabulary, "unseen"], k=rng.randrange(60))) for _ in range(2)]
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, bench, carry=["doc_id", "spans"], block_bytes=block_bytes).collect()
    assert len(got) == len(texts)
    for r in got:
        covered = [w for s in r.spans for w in range(s.start, s.end)]
        assert (r.n_words, covered, r.items) == expected(texts[r.row.doc_id], items)
        assert r.n_hit == len(covered) and r.row.spans == "x"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none, carry=["doc_id"]).first().n_hit == 0
    assert contamination(docs.limit(0), none, carry=["doc_id"]).collect() == []


def test_index_finds_and_locates_every_occurrence():
    rand = np.random.default_rng(3)
    for size in (1, 5, 400, 3000):
        text = rand.integers(0, 4, size)
        text[-1] = 0
        index = FMIndex(text)
        patterns = rand.integers(1, 5, (60, 5))
        lengths = rand.integers(1, 6, 60)
        low, high = index.search(patterns, lengths)
        for pattern, length, a, b in zip(patterns, lengths, low, high, strict=True):
            places = [i for i in range(size - length + 1) if (text[i : i + length] == pattern[:length]).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places
