"""Jobs that apply the training-data operators to whole tables.

Each takes a session and the folder that holds the tables as ``<name>.parquet``. Tokenizer
files are read from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (contamination, embedding_duplicates, html_text, infilling, mixing, packing, personal_data,
                          prefix_trie, simhash, token_counts, token_file, topk, toxicity)
from cinelake.llm.common import read_table, stored
from cinelake.session import job_dir

SOURCE_WEIGHTS = [3, 1, 2]      # sources in name order take these in turn
MIX_SHARE = 1.5                 # words of the mix per word of the corpus
SEQUENCE_BYTES = 32_768
TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and a digest of the pattern spans, and all spans."""
    def joined(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files, read them back, and digest each document."""
    path = job_dir(spark, "token_files")
    token_file.write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_file.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.simhash_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Sizes for packing: UTF-8 bytes and one end mark; equal texts form a cluster, empty ones none."""
    return docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"),
                       F.when(F.col("text") != "", F.xxhash64("text")).alias("cluster"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in byte-level training sequences, near-duplicates apart."""
    docs = read_table(spark, source_dir, "documents")
    groups = (simhash.simhash_duplicates(docs, shingle_words=3, max_bits=2).where("fingerprint <> 0")
              .groupBy("doc_id").agg(F.min("component_id").alias("cluster")))
    return packing.pack_sequences(document_sizes(docs).drop("cluster").join(groups, "doc_id", "left"), SEQUENCE_BYTES)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every twentieth embedding."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 64))).alias("embedding"))
    return topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and groups of embeddings within each label."""
    return embedding_duplicates.near_embeddings(read_table(spark, source_dir, "embeddings"), threshold=0.93)


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def _toxicity_model(docs: DataFrame, source_dir: str) -> dict:
    labels = read_table(docs.sparkSession, source_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.where(~_held_out("doc_id")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, source_dir, "documents")
    scored = toxicity.score_toxicity(docs, _toxicity_model(docs, source_dir))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(read_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), max_tokens=4096)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(read_table(spark, source_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for infilling between lines: its form, its parts' lengths, and
    digests of the new text and of the text restored from it."""
    store = infilling.store_frames(read_table(spark, source_dir, "documents"))
    return infilling.output_digests(infilling.fill_in_middle(store))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document: words hit, and a digest of the items."""
    found = contamination.find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """What conversations share when forks of a group begin with up to eight common turns."""
    turns = stored(prefix_trie.ordered_turns(read_table(spark, source_dir, "conversations")), "ordered_turns")
    return prefix_trie.prefix_trie(prefix_trie.graft_starts(turns, F.crc32(F.col("conv").cast("string")) % 9, group=5))


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    return toxicity.drop_toxic(docs, _toxicity_model(docs, source_dir), TOXIC_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place of every document of the mix in the training sequences."""
    return packing.pack_sequences(document_sizes(docs), SEQUENCE_BYTES)
