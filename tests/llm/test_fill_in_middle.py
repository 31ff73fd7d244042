import hashlib
import re

from pyspark.sql import functions as F

from paylens.llm.fill_in_middle import LineList, fill_in_middle, restored

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def expected(doc, text, percent):
    text = text or ""
    lines = LINES.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_equals_cutting_the_list_of_lines_and_restores_every_text(spark, rng):
    # Texts made up for the test, some with parts of markers beside the cuts.
    pieces = ["a", "é", "😀", "\n", "\n", "\r", " ", " ", "<", ">", "<P", "P>", "S>", "<M"]
    texts = [None, "", "\n", "\n\n", "no break", "last\n", "with <M> in it", "a\n" * 30_000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(80))) for _ in range(150)]
    docs = [(None if i % 50 == 49 else i // 2, text, "x") for i, text in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string, form string")
    for percent in (100, 30):
        made = fill_in_middle(table, carry=["doc_id", "text", "form"], percent=percent)
        rows = made.withColumn("back", restored()).collect()
        got = sorted((r.row.doc_id or -1, r.row.text or "", r[1:6]) for r in rows)
        assert got == sorted((doc or -1, text or "", expected(doc, text, percent)) for doc, text, _ in docs)
        assert all(r.back == (r.row.text or "") and r.row.form == "x" for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.where(F.lit(False)), carry=["doc_id"]).collect() == []


def test_places_between_lines(rng):
    for step in (2, 3, 8):
        for count in (0, 1, 2, 7, 8, 9, 64, 65, 500):
            lines = ["x" * rng.randrange(5) + "\n" for _ in range(count)]
            found = LineList("".join(lines), step)
            assert found.lines == count
            assert [found.place(r) for r in range(count + 1)] == [len("".join(lines[:r])) for r in range(count + 1)]
