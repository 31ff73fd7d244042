import zlib

import pytest
from pyspark.sql import functions as F

from paylens.llm.mixing import copies, document_rates, domain_shares
from paylens.llm.sharding import latest_slot_map, rebalanced, sharded, text_crc32, text_size, write_slot_map
from paylens.session import work_dir


def test_shards_are_whole_gapless_and_nearly_equal(spark, rng):
    rows = [(i, "é" * rng.randrange(400), "old", i) for i in range(3000)] + [(None, None, "old", 0), (5, "", "old", 0), (5, "", "old", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    records = docs.withColumns({"size": text_size(), "crc": text_crc32()})
    got = sharded(records, "size", ["doc_id", "crc"], work_dir(spark, "map"), shards=7).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(r[0]), str(r[1])) for r in rows)
    totals = {}
    for r in got:
        assert r.size == len((r.text or "").encode()) + 1 and r.crc == zlib.crc32((r.text or "").encode())
        totals.setdefault(r.shard, []).append(r)
    assert sorted(totals) == list(range(7))
    for mine in totals.values():
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
    bytes_ = [sum(r.size for r in mine) for mine in totals.values()]
    assert max(bytes_) - min(bytes_) < 0.01 * max(bytes_)


def test_adding_a_shard_moves_only_what_it_needs(spark, rng):
    sizes = [rng.randrange(1000) for _ in range(512)]
    before = rebalanced(sizes, 8)
    after = rebalanced(sizes, 9, before)
    moved = sum(s for s, a, b in zip(sizes, before, after, strict=True) if a != b)
    assert moved < 1.3 * sum(sizes) / 9
    folder = work_dir(spark, "map")
    write_slot_map(spark, folder, 1, before, [1] * 512)
    write_slot_map(spark, folder, 2, after, [1] * 512)
    assert [r.shard for r in latest_slot_map(spark, folder).orderBy("virtual_slot").collect()] == after


def test_empty_table_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, size long")
    assert sharded(docs, "size", ["doc_id"], work_dir(spark, "map")).collect() == []


@pytest.mark.parametrize("least", [0.0, 1.0])
@pytest.mark.parametrize("weight", [3.0, 12.0])
def test_rates_meet_the_targets(spark, rng, weight, least):
    rows = []
    for i in range(600):
        share = rng.random() if i % 5 == 0 else float(i % 3 == 0)
        rows.append((rng.randrange(1, 900), [share, 1 - share]))
    docs = spark.createDataFrame(rows, "words long, shares array<double>")
    rate, missed = document_rates(docs, [weight, 1.0], least=least)
    rated = docs.withColumn("rate", rate).collect()
    assert missed == []
    first = sum(r.rate * r.words * r.shares[0] for r in rated)
    second = sum(r.rate * r.words * r.shares[1] for r in rated)
    assert first / (first + second) == pytest.approx(weight / (weight + 1), abs=0.001)
    assert min(r.rate for r in rated) >= least
    if not least:
        assert first + second == pytest.approx(sum(r.words for r in rated), rel=0.003)


def test_domains_without_documents_are_reported(spark):
    docs = spark.createDataFrame([(100, [1.0, 0.0]), (300, [1.0, 0.0]), (None, [0.5, 0.5])], "words long, shares array<double>")
    with pytest.warns(UserWarning, match="miss their targets"):
        rate, missed = document_rates(docs, [3.0, 1.0])
    assert missed == [1]
    assert sum(r.rate * (r.words or 0) for r in docs.withColumn("rate", rate).collect()) == pytest.approx(300)
    assert document_rates(docs.limit(0), [3.0, 1.0])[1] == []


def test_copies_round_to_the_rate(spark):
    docs = spark.range(20000).select(copies(F.lit(1.3), "id").alias("n"))
    assert {r.n for r in docs.distinct().collect()} == {1, 2}
    assert docs.agg(F.avg("n")).first()[0] == pytest.approx(1.3, abs=0.02)


def test_domain_shares_follow_the_words(spark, rng):
    vocabulary = {"a": ["red", "green"], "b": ["one", "two"]}
    texts = [(i, name, " ".join(rng.choices(vocabulary[name], k=8))) for i, name in enumerate(["a", "b"] * 60)]
    docs = spark.createDataFrame([(i, text) for i, _, text in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, name) for i, name, _ in texts[:80]] + [(900, None)], "doc_id long, domain string")
    got = {r.row.doc_id: r.shares for r in domain_shares(docs, labels, ["a", "b"], ["doc_id"]).collect()}
    assert len(got) == 122 and all(sum(s) == pytest.approx(1) for s in got.values())
    assert all((got[i][0] > 0.8) == (name == "a") for i, name, _ in texts[80:])
    unfitted = domain_shares(docs, labels, ["a", "b"], ["doc_id"], sample_rows=0).collect()
    assert len(unfitted) == 122 and all(r.shares == [0.5, 0.5] for r in unfitted)
