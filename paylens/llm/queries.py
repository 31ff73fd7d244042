"""The operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.centroid_clustering import clustered
from paylens.llm.chat_format import digests, formatted_turns, tokenizer_definition
from paylens.llm.decontamination import contamination, is_contaminated
from paylens.llm.fill_in_middle import fill_in_middle, restored
from paylens.llm.html_text import extracted
from paylens.llm.license_scan import scanned
from paylens.llm.mixing import document_rates, domain_shares, word_count
from paylens.llm.nearest_neighbours import nearest_neighbours
from paylens.llm.ngram_jaccard_join import near_duplicate_classes
from paylens.llm.passage_dedup import without_repeated_passages
from paylens.llm.sharding import sharded, text_crc32, text_size
from paylens.llm.toxicity import fit_chain, is_toxic, score
from paylens.llm.warc import read_archives, write_archives
from paylens.session import checkpoint_root, work_dir

# Languages of the documents and the parts of all words that each is to have.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity 0.75."""
    return near_duplicate_classes(_table(spark, tables, "documents"))


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words repeat 13-word windows of benchmark items, and which items."""
    found = contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), carry=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def sharding(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard out of 16 of nearly equal bytes, and its place there."""
    records = _table(spark, tables, "documents").select("doc_id", text_size().alias("size"), text_crc32().alias("text_crc32"))
    checkpoint_root(spark)
    placed = sharded(records.checkpoint(), "size", ["doc_id", "text_crc32"], work_dir(spark, "slot-map"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its share in every language and the rate that brings the languages'
    expected words to their target weights. ``missed`` names languages for which that is
    impossible, such as those without documents."""
    docs = _table(spark, tables, "documents")
    checkpoint_root(spark)
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    counted = docs.select("doc_id", "text", word_count().alias("words"))
    shares = domain_shares(counted, labels, list(LANGUAGE_WEIGHTS), carry=["doc_id", "words"]).select("row.*", "shares").checkpoint()
    languages = list(LANGUAGE_WEIGHTS)
    rate, missed = document_rates(shares, list(LANGUAGE_WEIGHTS.values()))
    return shares.select(
        "doc_id",
        "words",
        *[F.col("shares")[i].alias(f"share_{name}") for i, name in enumerate(languages)],
        rate.alias("rate"),
        F.lit([languages[i] for i in missed]).cast("array<string>").alias("missed"),
    )


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the probabilities that it is of poor quality and that it is toxic."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    scored = score(docs, fit_chain(docs, labels, ["poor", "toxic"]), carry=["doc_id"])
    return scored.select("row.doc_id", "poor", "toxic", is_toxic().alias("rejected"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back."""
    archives = write_archives(_table(spark, tables, "pages"), work_dir(spark, "warc"), date="2024-01-01T00:00:00Z")
    return read_archives(spark, archives).drop("payload")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scanned(_table(spark, tables, "documents"), carry=["doc_id"]).select("row.*", "*").drop("row")


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extracted(_table(spark, tables, "pages"), carry=["page_id", "url"]).select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words stand in 13-word passages of earlier documents, and a
    digest of the others."""
    found = without_repeated_passages(_table(spark, tables, "documents"), carry=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut in three between lines and rearranged, with digests of the example
    and of the text restored from it."""
    made = fill_in_middle(_table(spark, tables, "documents"), carry=["doc_id"])
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return made.select("row.doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster out of 8, its squared distance, and the sums of those."""
    found, centroids = clustered(_table(spark, tables, "embeddings"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    in_cluster = lambda values, kind: F.lit(values).cast(f"array<{kind}>")[F.col("cluster")]
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        in_cluster([sums.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        in_cluster(digests, "string").alias("centroid_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of conversations that were formatted as tokens and read back from them."""
    definition = tokenizer_definition()
    return digests(formatted_turns(conversations, definition), definition)
