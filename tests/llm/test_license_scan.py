import re

from paylens.llm.license_scan import BASE, FOUND, licences, scanned


def test_places_equal_looking_at_every_word(spark, rng):
    pool = ["cc", "BY", "general", "Public", "license", "all", "rights", "reserved", "the", "é", "version", "3", "gnu"]
    texts = [None, "", "...", "CC-BY-NC 4.0", "cc by cc by", "All Rights\nReserved.", "Licensed under the Apache License, Version 2.0.", "by cc"]
    texts += [" ".join(rng.choices(pool, k=rng.randrange(80))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = scanned(docs, ["doc_id", "labels"]).collect()
    assert len(got) == len(texts)
    for r in got:
        lower = (texts[r.row.doc_id] or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for p, label in BASE.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and r.score in (0, 0.25, 0.5)
    assert got[0].labels == "" and [r.labels for r in got if r.row.doc_id == 6] == ["apache-2.0"]


# Made-up holders around the wording that all such notices share.
MIT = """Copyright (c) 2031 Ada Example and others

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
{holders} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
APACHE = """# Copyright 2030 The Made-Up Project
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     https://www.apache.org/licenses/LICENSE-2.0
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""


def test_whole_licences_with_other_names_and_years(spark):
    mit = MIT.format(holders="AUTHORS OR COPYRIGHT HOLDERS")
    bsd = [" ".join(passage) for passage in licences()["bsd"][1:]]
    bsd = "\n".join(["Copyright 1999 Nobody. All rights reserved.", *bsd[:3], "Neither the name of Nobody Inc nor the names of others.", *bsd[3:]])
    texts = {
        "mit": mit,
        "mit, other holders": MIT.format(holders="PEOPLE AT EXAMPLE LTD WHO WROTE THIS"),
        "apache-2.0": APACHE,
        "bsd": bsd,
        "both": "print(1)\n" * 3000 + APACHE + "\nsome code between\n" + mit,
        "mention": "This tool is available under the MIT License.",
        "first words": mit[:130],
        "mixed up": " ".join(sorted(mit.split())) + " permission is hereby granted free of charge",
        "none": "A person may use a copy of the notice.",
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r.row.name: r for r in scanned(docs, ["name"]).collect()}
    assert got["mit"].labels == "mit" and got["mit"].score == 1
    assert got["mit, other holders"].labels == "mit" and 0.9 < got["mit, other holders"].score < 1
    assert got["apache-2.0"].labels == "apache-2.0" and got["apache-2.0"].score > 0.95
    assert got["bsd"].labels == "bsd,reserved" and got["bsd"].score == 1
    assert got["both"].labels == "apache-2.0,mit" and got["both"].score == 1
    assert all(got[name].score == 0.5 < FOUND for name in ("mention", "first words", "mixed up"))
    assert got["none"].labels == "" and got["none"].score < 0.5


def test_empty_table(spark):
    assert scanned(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []
