import re
import time

import numpy as np
import pytest

from paylens.llm.ngram_jaccard_join import near_duplicate_classes
from paylens.llm.similarity_trie import components_of_similar_sets

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Every pair compared; the smallest id that links reach."""
    sets = [shingles(text) for _, text, _ in rows]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                both = None in (rows[i][0], rows[j][0])
                if a and b and not both and 100 * len(a & b) >= 75 * len(a | b) and label[j] < label[i]:
                    label[i] = label[j]
                    changed = True
    smallest = {}
    for (doc_id, _, _), name in zip(rows, label, strict=True):
        if doc_id is not None:
            smallest[name] = min(doc_id, smallest.get(name, doc_id))
    return sorted(
        (str(doc_id), len(s), None if doc_id is None else smallest[name])
        for (doc_id, _, _), s, name in zip(rows, sets, label, strict=True)
    )


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1])] = [rng.choice(["new", "other", f"w{rng.random()}"])]
    return " ".join(words)


@pytest.fixture
def rows(rng):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x" * 3000, "é É", "É é", "a b c d e", "A b\tc d  e"]
    for size in (30, 120, 400):
        base = [f"b{size}-{i}" for i in range(size)]
        texts += [edited(rng, base, rng.choice([0, 1, 2, size // 40, size // 20, size // 12])) for _ in range(30)]
        chain = base
        for _ in range(8):  # each is near the one before it, the last is far from the first
            chain = edited(rng, chain, size // 40 + 1).split()
            texts.append(" ".join(chain))
    texts += [passage + " " + " ".join(f"own{i}-{k}" for k in range(80)) for i in range(25)]
    texts += [texts[20]] * 12
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, "kept apart") for i, t in zip(ids, texts, strict=True)] + [(None, texts[20], None), (ids[0], texts[30], None)]


@pytest.mark.parametrize("limits", [{}, {"block_members": 3000, "bucket_members": 500}])
def test_classes_equal_comparing_every_pair(spark, rows, limits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = near_duplicate_classes(docs, **limits).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == expected(rows)


def test_copies_around_the_limit_are_joined_in_few_rounds(spark, rng, monkeypatch):
    base = [f"b{i}" for i in range(200)]
    rows = [(i, edited(rng, base, rng.randrange(3, 12)), None) for i in range(80)]
    frame, rounds = type(spark.range(0)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA), block_members=3000).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == expected(rows)
    assert len(rounds) < 40


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_large_group_of_near_copies_is_joined_fast():
    random = np.random.default_rng(5)
    sets = []
    for edits in random.integers(0, 30, 2500):
        members = np.arange(400)
        for start in random.integers(0, 396, edits):
            members[start : start + 5] = random.integers(400, 2**40, 5)
        sets.append(np.unique(members).astype(np.uint64))
    began = time.perf_counter()
    labels = components_of_similar_sets(sets)
    assert time.perf_counter() - began < 8

    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    holds = np.zeros((len(sets), int((names < 400).sum())), np.float32)
    owners = np.repeat(np.arange(len(sets)), sizes)
    holds[owners[places < holds.shape[1]], places[places < holds.shape[1]]] = 1
    links = 175 * (holds @ holds.T) >= 75 * (sizes[:, None] + sizes)
    expected, before = np.arange(len(sets)), None
    while before is None or (expected != before).any():
        before = expected
        expected = np.minimum(expected, np.where(links, expected, len(sets)).min(1))
    assert labels.tolist() == expected.tolist()
