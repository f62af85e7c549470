"""Corpus jobs over a folder of tables: each takes a session and the folder's path.

The folder holds ``documents.parquet``, ``pages.parquet``, ``embeddings.parquet``,
``labels.parquet`` and ``benchmark.parquet``.  Every job runs over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.fingerprints import compare_edited
from touchledger.llm.infill import fill_in_middle, original_text
from touchledger.llm.language import identify_languages
from touchledger.llm.mixing import mixed_documents
from touchledger.llm.near_dedup import near_duplicates
from touchledger.llm.neighbours import nearest_vectors
from touchledger.llm.pieces import Pieces, decode_pieces, encode_pieces
from touchledger.llm.quality import score_documents
from touchledger.llm.search import ranked_search
from touchledger.llm.tokenfiles import tokenize_to_files
from touchledger.llm.toxicity import score_toxicity
from touchledger.llm.url_rules import Rule, judge_urls
from touchledger.llm.warc import archive_pages

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents on three-word shingles, from a similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how near it is to its edited text and to the next document."""
    return compare_edited(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the files written, with their checksum as read back."""
    return tokenize_to_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return identify_languages(_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that keeps every source near its target share."""
    return mixed_documents(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule fits each page's URL, and whether the page may be used."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text again.

    A text that itself holds the blank mark comes back with a blank there.
    """
    pieces = Pieces.load(_tokenizer("piece_bpe_32k.model"))
    coded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), pieces)
    same = F.coalesce("text", F.lit("")) == F.coalesce(decode_pieces(F.col("piece_ids"), pieces), F.lit(""))
    return coded.select("doc_id", "piece_ids", same.alias("restored"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from all pages hold for each."""
    return archive_pages(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text, its source and its source's section (by language)."""
    return score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), F.col("source"), F.col("lang"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged for fill-in-the-middle training, with checksums of the result and of the text read back from it."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    sums = [F.sha2(text, 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (original_text(F.col("output"), F.col("form")), "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *sums)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
