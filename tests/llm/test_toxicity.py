from paylens.llm.toxicity import fit_chain, score


def test_held_out_documents(spark, rng):
    calm = [f"calm{i}" for i in range(300)]
    rows = []
    for i in range(900):
        toxic, poor = i % 4 == 0, i % 3 == 0
        words = rng.choices(calm, k=rng.randrange(5, 60)) + ["spamword"] * poor
        words += [rng.choice(["nasty", "Nastyness", "vile"]) for _ in range(2)] if toxic else []
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(poor), int(toxic), "x"))
    docs = spark.createDataFrame([(*r[:2], r[4]) for r in rows] + [(None, None, "x"), (7000, "", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows[:600]] + [(5, None, 1), (0, 1, None)], "doc_id long, poor int, toxic int")
    chain = fit_chain(docs, labels, ["poor", "toxic"])
    got = {r.row.doc_id: r for r in score(docs, chain, ["doc_id", "toxic"]).collect()}
    assert len(got) == 902 and got[None].toxic < 0.5 and got[3].row.toxic == "x"
    wrong = [i for i, _, poor, toxic, _ in rows[600:] if (got[i].toxic >= 0.5) != toxic or (got[i].poor >= 0.5) != poor]
    assert len(wrong) <= 6


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    chain = fit_chain(docs, none, ["toxic"])
    assert score(docs, chain, ["doc_id"]).first().toxic == 0.5
    assert score(docs.limit(0), chain, ["doc_id"]).collect() == []
