"""Each operator applied to the whole table of a folder; every job takes (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import (decontamination, extraction, languages, near_duplicates, packing, quality, repeated_passages,
                         search, sharding, token_counts, url_rules, whitening)
from martlet.session import shared_root

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return extraction.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without sentences of passages that an earlier document has."""
    return repeated_passages.remove_repeated_sentences(_table(spark, folder, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in 16 shards of near-equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document has."""
    return repeated_passages.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 1024).alias("over_limit"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = quality.judge_quality(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items of which each document holds a passage of ten words, and the words it shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, _table(spark, folder, "benchmark"), run_length=10)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable embedding along the 32 axes of greatest variance, every axis scaled to variance one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.whole_number_vector("embedding", 64, 1_000_000).alias("x"))
    fit = whitening.fit_whitening(vectors, "x", components=32)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    placed = fit.apply(vectors, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                         explained[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the labels of two thirds of them; the others show how well it works."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    learnt = languages.learn_languages(docs.filter(~F.coalesce(held_out, F.lit(False))))
    found = languages.identify_languages(docs.select("doc_id", "text"), learnt)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to review what the corpus has on its subject."""
    index = search.build_index(_table(spark, folder, "documents"), f"{shared_root(spark)}/search-{uuid.uuid4().hex}")
    return search.search(index, _table(spark, folder, "benchmark"))
