"""The operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    bpe, contamination, hilbert_shards, language, lexical_search, line_runs, neighbours, simhash, spelling, suffix_tree, toxicity,
    unigram_counts, warc,
)
from marketframe.llm.common import remainder
from marketframe.sources.sinks import new_run_folder
from marketframe.sources.tables import read_table

BENCHMARK_WINDOW = 13
SHINGLE = 4


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    with open(tokenizer_file(name), encoding="utf-8") as f:
        return f.read()


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts, near in source, language and size."""
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, root, "documents").select(
        "doc_id", "source", "lang", (F.length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
    )
    dims = [hilbert_shards.text_rank("source"), hilbert_shards.text_rank("lang"), F.col("size")]
    return hilbert_shards.hilbert_shards(rows, "doc_id", dims, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram reading of the 32,000-piece vocabulary."""
    pieces = unigram_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return unigram_counts.count_tokens(docs, pieces).select("doc_id", "n_tokens")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=SHINGLE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents outside the held-out fold."""
    return toxicity.fit_toxicity(docs, labels.where(remainder("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, and whether the model could have seen its label."""
    docs = read_table(spark, root, "documents")
    model = toxicity_model(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with what each shares with the benchmark."""
    return contamination.find_contamination(docs, contamination.item_windows(benchmark, BENCHMARK_WINDOW))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_benchmark(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = tokenizer_definition()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, definition), definition).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_model(docs: DataFrame) -> language.LanguageModel:
    """The language model of the documents outside the held-out fold."""
    return language.fit_languages(docs.where(remainder("doc_id", 3) != 1))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, and whether the model could have seen its label."""
    docs = read_table(spark, root, "documents")
    return language.detect_languages(docs.select("doc_id", "text"), language_model(docs)).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as deduplicated archives and read them back."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    path = new_run_folder(spark, "archives")
    warc.write_archives(warc.resolve_revisits(pages, "page_id", "html"), path, "page_id", "url", "html")
    return warc.captured_payloads(warc.read_archives(spark, path)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, from those outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 1
    return suffix_tree.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that documents with smaller ids have, as a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, with some typing slips put in, traced to their usual forms."""
    words = spelling.count_words(read_table(spark, root, "documents"), slip_every=199).where("n >= 5")
    return spelling.variant_groups(words).select("word", "form", "root", "n", "n_near", "form_n")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
