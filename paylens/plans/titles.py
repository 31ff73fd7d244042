"""Job-title variants: titles that name the same role in different words or languages.

1. Each distinct title gets a canonical key (computed once per distinct title, not per
   row): Unicode NFKC, lower case, role words of other languages mapped to English, words
   that name no role (stop words, numbers, grades, contract and region) dropped, the
   remaining words of the whole title sorted.
2. Spelling variants among the words of all keys are merged: each alphabetic word of
   five or more letters gets a MinHash signature over its character bigrams, cut into
   bands whose hashes also carry the word's first letter; words sharing a band are
   linked to the smallest of them, so no list of word pairs is ever built. The least word
   of each connected component is the canonical spelling.
3. Keys are rebuilt from canonical words, and titles with equal keys form a cluster.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylens.operators.aggregates import stats_from_counts
from paylens.operators.components import connected_components
from paylens.session import ship_package

# Role words of the survey's other languages (and common abbreviations), as English.
ROLE_WORDS = {
    "científico": "scientist",
    "cientista": "scientist",
    "ingeniero": "engineer",
    "engenheiro": "engineer",
    "analista": "analyst",
    "datos": "data",
    "dados": "data",
    "análisis": "analytics",
    "análise": "analytics",
    "arquitecto": "architect",
    "arquiteto": "architect",
    "gerente": "manager",
    "jefe": "head",
    "líder": "lead",
    "sênior": "senior",
    "júnior": "junior",
    "ingénieur": "engineer",
    "ingénieure": "engineer",
    "ingénieur·e": "engineer",
    "données": "data",
    "scientifique": "scientist",
    "analyste": "analyst",
    "architecte": "architect",
    "responsable": "lead",
    "chef": "head",
    "daten": "data",
    "dateningenieur": "data engineer",
    "datenwissenschaftler": "data scientist",
    "datenanalyst": "data analyst",
    "ingenieur": "engineer",
    "leiter": "head",
    "veri": "data",
    "mühendisi": "engineer",
    "bilimci": "scientist",
    "bilimcisi": "scientist",
    "analisti": "analyst",
    "analist": "analyst",
    "инженер": "engineer",
    "данных": "data",
    "аналитик": "analyst",
    "учёный": "scientist",
    "ученый": "scientist",
    "архитектор": "architect",
    "データ": "data",
    "エンジニア": "engineer",
    "基盤": "platform",
    "サイエンティスト": "scientist",
    "アナリスト": "analyst",
    "ml": "machine learning",
    "bi": "business intelligence",
    "sr": "senior",
    "jr": "junior",
}
# Words that carry no role meaning.
STOP_WORDS = frozenset({"de", "of", "da", "do", "des", "du", "la", "le", "el", "the", "and", "y", "e", "et", "&"})
# Words about the contract or the region of a job, not about the role.
CONDITIONS = frozenset(
    {"part", "full", "time", "remote", "hybrid", "onsite", "contract", "temporary", "emea", "apac", "amer", "latam"}
)
# Roman numerals used as grade suffixes.
GRADE_NUMERALS = frozenset({"i", "ii", "iii", "iv", "v"})

# Role words written without spaces between words (CJK); spaced out before splitting.
_CJK_WORDS = re.compile(
    "|".join(re.escape(w) for w in sorted(ROLE_WORDS, key=len, reverse=True) if re.search("[\u3040-\u30ff\u4e00-\u9fff]", w))
)
_TOKEN = re.compile(r"[^\w·]+")


def title_key(title: str | None) -> str | None:
    """The canonical key of a raw title (see the module description)."""
    if title is None:
        return None
    text = unicodedata.normalize("NFKC", title).lower()
    text = _CJK_WORDS.sub(lambda m: f" {m.group(0)} ", text)
    words: set[str] = set()
    for token in _TOKEN.split(text):
        token = token.strip("·_")
        if not token or token in STOP_WORDS | CONDITIONS | GRADE_NUMERALS:
            continue
        if token.isdigit() or token.startswith("#"):
            continue
        words.update(ROLE_WORDS.get(token, token).split())
    return " ".join(sorted(words)) if words else None


@F.pandas_udf(StringType())
def title_keys(titles: pd.Series) -> pd.Series:
    """Vectorised :func:`title_key`."""
    return titles.map(title_key, na_action="ignore")


def _signature_bands(word: str, bands: int, rows: int) -> F.Column:
    """Band hashes of the MinHash signature of a word's character bigrams.

    Every band hash also carries the word's first letter, so only words that start
    alike can be linked.
    """
    shingles = f"transform(sequence(1, greatest(length({word}) - 1, 1)), i -> substr({word}, i, 2))"
    mins = [F.expr(f"array_min(transform({shingles}, s -> xxhash64(concat('{j}:', s))))") for j in range(bands * rows)]
    shape = [F.substring(F.col(word), 1, 1)]
    return F.array(*[F.xxhash64(F.lit(b), *shape, *mins[b * rows : (b + 1) * rows]) for b in range(bands)])


MIN_WORD_LENGTH = 5


def canonical_words(words: DataFrame, *, bands: int = 3, rows_per_band: int = 6) -> DataFrame:
    """(word, canonical) for every distinct word; short words stay as they are."""
    nodes = words.select(F.col("word").alias("node")).distinct()
    long_words = nodes.where((F.length("node") >= MIN_WORD_LENGTH) & ~F.col("node").rlike("[0-9_]"))
    edges = long_words.select("node", F.explode(_signature_bands("node", bands, rows_per_band)).alias("grp"))
    # Words of a band are tied to its smallest word, which connects them all.
    smallest = edges.groupBy("grp").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = edges.join(smallest, "grp").select(F.col("node").alias("a"), "b")
    labels = nodes.join(connected_components(ties), "node", "left")
    return labels.select(F.col("node").alias("word"), F.coalesce("component", "node").alias("canonical"))


def title_variant_clusters(df: DataFrame, *, bands: int = 3, rows_per_band: int = 6) -> DataFrame:
    """One row per distinct non-NULL title with its cluster.

    Columns: job_title, rows, title_key (canonical words, sorted), cluster_title (the
    cluster's most frequent title, ties by title), cluster_titles (distinct titles in the
    cluster) and cluster_rows (rows of all its titles).
    """
    ship_package(df.sparkSession)
    titles = df.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(F.count(F.lit(1)).alias("rows"))
    keyed = titles.withColumn("_key", F.coalesce(title_keys(F.col("job_title")), F.lower(F.col("job_title"))))
    keyed = keyed.checkpoint(eager=True)
    key_words = keyed.select("_key").distinct().select("_key", F.explode(F.split("_key", " ")).alias("word"))
    canon = canonical_words(key_words.select("word"), bands=bands, rows_per_band=rows_per_band)
    rebuilt = (
        key_words.join(canon, "word")
        .groupBy("_key")
        .agg(F.array_join(F.array_sort(F.collect_set("canonical")), " ").alias("title_key"))
    )
    clustered = keyed.join(rebuilt, "_key").drop("_key")
    per_cluster = clustered.groupBy("title_key").agg(
        F.max("rows").alias("_top"), F.count(F.lit(1)).alias("cluster_titles"), F.sum("rows").alias("cluster_rows")
    )
    with_totals = clustered.join(per_cluster, "title_key")
    leader = (
        with_totals.where(F.col("rows") == F.col("_top"))
        .groupBy("title_key")
        .agg(F.min("job_title").alias("cluster_title"))
    )
    return with_totals.join(leader, "title_key").select(
        "job_title", "rows", "title_key", "cluster_title", "cluster_titles", "cluster_rows"
    )


def cluster_salary_stats(df: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """Salary statistics per title cluster: titles, rows, mean, exact median, min, max.

    ``clusters`` is the result of :func:`title_variant_clusters` (computed when omitted);
    rows are matched to it by their raw title, so a role is measured across all of its
    spellings and languages. Rows without a title are left out.
    """
    clusters = clusters if clusters is not None else title_variant_clusters(df)
    mapping = clusters.select("job_title", "cluster_title", "cluster_titles")
    # Counted first, so that a frequent title brings its distinct salaries to the join, not its rows.
    counts = df.where(F.col("job_title").isNotNull()).groupBy("job_title", "salary_in_usd").agg(F.count("*").alias("n"))
    merged = counts.join(mapping, "job_title").groupBy("cluster_title", "salary_in_usd").agg(F.sum("n").alias("n"))
    stats = stats_from_counts(merged, "cluster_title", "salary_in_usd", rows_name="rows")
    titles_per_cluster = mapping.groupBy("cluster_title").agg(F.max("cluster_titles").alias("titles"))
    return stats.join(titles_per_cluster, "cluster_title").select(
        "cluster_title", "titles", "rows", "mean", "median", "min", "max"
    ).orderBy(F.desc("rows"), "cluster_title")
