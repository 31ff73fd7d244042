import re

import numpy as np
import pytest

from paylens.llm.passage_dedup import without_repeated_passages
from paylens.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, window):
    """Per row: the places of words in windows that also stand under a smaller id."""
    first = {}
    words = [WORD.findall(text or "") for _, text in docs]
    windows = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
    for (doc, _), mine in zip(docs, windows, strict=True):
        for w in mine if doc is not None else []:
            first[w] = min(doc, first.get(w, doc))
    out = []
    for (doc, _), mine, all_words in zip(docs, windows, words, strict=True):
        gone = {i + k for i, w in enumerate(mine) if w in first and (doc is None or first[w] < doc) for k in range(window)}
        out.append((len(all_words), sorted(gone), " ".join(w for i, w in enumerate(all_words) if i not in gone)))
    return out


def found(rows, docs):
    rows = {r.row.place: r for r in rows}
    assert len(rows) == len(docs)
    places = [[i for s in rows[p].spans for i in range(s.start, s.end)] for p in range(len(docs))]
    assert [rows[p].n_removed for p in range(len(docs))] == [len(p) for p in places]
    return [(rows[p].n_words, places[p], rows[p].kept) for p in range(len(docs))]


def made_up_documents(rng):
    vocabulary = ["the", "The", "of", "é", "a b", "x-1"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.choice([12, 13, 14, 40, 90]))) for _ in range(8)]
    texts = [None, "", " \n\t", "one", passages[3], " ".join(["la"] * 300), " ".join(["la"] * 70) + " end"]
    for _ in range(80):
        parts = [rng.choice(passages) for _ in range(rng.randrange(3))]
        parts += [" ".join(f"{w}{rng.randrange(30)}" for w in rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(2)]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \r\n "]).join(parts))
    texts += texts[10:20]
    ids = [rng.randrange(1000) for _ in texts]
    ids[5:8], ids[-3:] = [7, 7, 7], [None, None, 3]
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("settings", [{}, {"group_bytes": 600}, {"group_bytes": 600, "most_pieces": 2}, {"window": 4}])
def test_equals_comparing_every_window(spark, rng, settings):
    docs = made_up_documents(rng)
    rows = [(doc, text, place, "x") for place, (doc, text) in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, place int, kept string").repartition(3)
    got = without_repeated_passages(table, carry=["doc_id", "place", "kept"], **settings).collect()
    assert found(got, docs) == expected(docs, settings.get("window", 13))
    assert all(r.row.kept == "x" for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_passages(none, carry=["doc_id"]).collect() == []


def test_automaton_finds_the_longest_match_at_every_place():
    rand = np.random.default_rng(5)
    for _ in range(60):
        automaton, known = SuffixAutomaton(), set()
        for _ in range(4):
            text = rand.integers(0, 3, rand.integers(0, 14)).tolist()
            asked = rand.integers(0, 4, 20).tolist()
            longest = [max((n for n in range(1, i + 2) if tuple(asked[i + 1 - n : i + 1]) in known), default=0) for i in range(20)]
            assert automaton.matching_statistics(asked) == longest
            automaton.add(text)
            known |= {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
