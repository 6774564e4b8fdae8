"""The corpus operators over a folder of tables.

Each function takes the session and a folder that holds ``documents.parquet``
(and ``labels.parquet`` where labels are used) and returns the operator's
whole result for that folder with production parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.llm.context_tree import score_texts
from pricescope.llm.exact_dedup import exact_duplicates
from pricescope.llm.impact_search import ranked_documents
from pricescope.llm.minhash import near_duplicate_sets
from pricescope.llm.mixing import mix_sources
from pricescope.llm.packing import pack_sequences
from pricescope.llm.prefix_trie import member_digests, prefix_trie
from pricescope.llm.pseudonyms import pseudonymize
from pricescope.llm.quality import classify_quality
from pricescope.llm.search import similar_documents
from pricescope.llm.simhash import near_duplicates
from pricescope.llm.spans import remove_repeated_spans
from pricescope.llm.token_files import read_token_files, write_token_files
from pricescope.session import work_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of all equal texts."""
    return exact_duplicates(_documents(spark, base_dir))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words each document gives to a mix with weighted sources."""
    return mix_sources(_documents(spark, base_dir))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    return near_duplicates(_documents(spark, base_dir))


def similar_shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's component of texts that share 85% of their word shingles."""
    return near_duplicate_sets(_documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' tokens packed into as few sequences as possible."""
    return pack_sequences(_documents(spark, base_dir))


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    path = work_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(_documents(spark, base_dir), path)
    return read_token_files(spark, path, with_ids=False)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from ``labels``."""
    return classify_quality(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_spans(_documents(spark, base_dir))


def pseudonymized_documents(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its private data replaced; pass your own secret ``key``."""
    return pseudonymize(_documents(spark, base_dir), key)


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a byte model of the training documents."""
    return score_texts(_documents(spark, base_dir))


def most_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best BM25 matches, among all documents, of every document whose id
    is divisible by 100."""
    docs = _documents(spark, base_dir)
    return similar_documents(docs, docs.where("doc_id % 100 = 0"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item's words best."""
    return ranked_documents(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, with a digest of those that end there."""
    trie = prefix_trie(turns, conversations)
    nobody = F.sha2(F.lit(""), 256)
    return (trie.nodes.join(member_digests(trie.ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))
