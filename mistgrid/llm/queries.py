"""Ready-to-run corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents``, ``benchmark``, ``pages`` and ``embeddings``
as ``<name>.parquet``. Where an operator returns texts or token ids, the job
reduces them to the columns a report or a comparison needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.llm.collocations import collocations
from mistgrid.llm.decontamination import contained_items
from mistgrid.llm.embedding_dedup import embedding_links
from mistgrid.llm.html_text import train_tag_weights, with_main_text
from mistgrid.llm.language_id import train_language_model, with_language
from mistgrid.llm.line_dedup import dedup_lines
from mistgrid.llm.lm_scoring import score_documents
from mistgrid.llm.packing import pack_documents
from mistgrid.llm.personal_data import sample_texts, train_segment_model, with_personal_data
from mistgrid.llm.secret_scan import frequent_identifiers, with_secrets
from mistgrid.llm.simhash_dedup import simhash_groups
from mistgrid.llm.url_filter import Rule, judge_urls

#: Word shingle length and bit distance of the SimHash near-duplicate jobs.
SIMHASH_WORDS, SIMHASH_BITS = 3, 3

URL_RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The tokenizer's vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they hold."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the 4096-token training sequences."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = train_language_model(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings with the same label."""
    return embedding_links(table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or secrets."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_personal_data(docs, train_segment_model(sample_texts(docs))).drop("text")


def judged_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Allow or block every page by host rules and the list of canonical URLs in ``listed``."""
    return judge_urls(pages.select("page_id", "url"), URL_RULES, listed).drop("url")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, folder, "pages")
    texts = with_main_text(pages.select("page_id", "url", "html"), train_tag_weights(pages)).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def corpus_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under an n-gram model of the whole corpus."""
    return score_documents(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand elsewhere already, exactly or nearly."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, folder, "documents"), shingle_words=SIMHASH_WORDS, max_distance=SIMHASH_BITS)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds keys, passwords or tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_secrets(docs, frequent_identifiers(docs)).drop("text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"))
