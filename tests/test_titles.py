"""Title keys and title clusters on titles built by the test."""


from paylens.plans.titles import canonical_words, title_key, title_variant_clusters


def test_title_key_normalises_languages_and_decorations():
    assert title_key("Инженер данных") == title_key("Data Engineer") == "data engineer"
    assert title_key("Ingénieur·e Données") == "data engineer"
    assert title_key("Veri Mühendisi") == "data engineer"
    assert title_key("Ａｎａｌｙｔｉｃｓ Ｅｎｇｉｎｅｅｒ") == "analytics engineer"
    assert title_key("Data Engineer - EMEA 25563") == "data engineer"
    assert title_key("Data Engineer (part-time) 229242") == "data engineer"
    assert title_key("Data Engineer II") == "data engineer"
    assert title_key("Analista de Dados Sênior") == title_key("Senior Data Analyst")
    assert title_key("データ基盤エンジニア") == title_key("Data Platform Engineer")
    assert title_key("ML Engineer") == title_key("Machine Learning Engineer")
    assert title_key("Data Scientist") != title_key("Data Engineer")
    assert title_key(None) is None


def test_spelling_variants_merge_but_distinct_words_do_not(spark):
    words = spark.createDataFrame([(w,) for w in ["modeler", "modeller", "strategist", "specialist", "data"]], "word string")
    got = {r.word: r.canonical for r in canonical_words(words).collect()}
    assert got["modeller"] == got["modeler"] == "modeler"
    assert got["strategist"] != got["specialist"]
    assert got["data"] == "data"


def test_clusters(spark):
    titles = ["Data Engineer"] * 5 + ["data engineer", "Инженер данных", "Data Engineer - EMEA 1", "Data Scientist",
                                       "Data Modeller", "Data Modeler", "Data Modeler", None]
    df = spark.createDataFrame([(t,) for t in titles], "job_title string")
    got = {r.job_title: r for r in title_variant_clusters(df).collect()}
    assert None not in got
    for t in ["data engineer", "Инженер данных", "Data Engineer - EMEA 1"]:
        assert got[t].cluster_title == "Data Engineer"
        assert got[t].cluster_rows == 8 and got[t].cluster_titles == 4
    assert got["Data Scientist"].cluster_title == "Data Scientist"
    assert got["Data Modeller"].cluster_title == "Data Modeler"
    assert sum(r.rows for r in got.values()) == len([t for t in titles if t is not None])


def test_cluster_salary_stats(spark):
    from paylens.plans.titles import cluster_salary_stats

    rows = [("Data Engineer", 100), ("data engineer", 300), ("Инженер данных", 200), ("Data Scientist", 50), (None, 7)]
    df = spark.createDataFrame(rows, "job_title string, salary_in_usd bigint")
    got = {r.cluster_title: tuple(r)[1:] for r in cluster_salary_stats(df).collect()}
    assert got == {"Data Engineer": (3, 3, 200.0, 200, 100, 300), "Data Scientist": (1, 1, 50.0, 50, 50, 50)}


def test_whole_titles_count():
    assert title_key("Director, Data Engineering") != title_key("Director, Sales")
    assert title_key("Analyst (Fraud)") != title_key("Analyst (Pricing)")


def test_components_of_long_chains_and_separate_pairs(spark):
    from paylens.operators.components import connected_components

    chain = [(i, i + 1) for i in range(10, 310)]
    edges = spark.createDataFrame([*chain[::-1], (5, 4), (7, 7), (1000, 4), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 10 for i in range(10, 311)} | {4: 4, 5: 4, 1000: 4}
    assert connected_components(edges.limit(0)).collect() == []
