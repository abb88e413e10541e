"""Jobs over named tables: each takes ``(spark, data_dir)`` and returns its result.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import (contour_whitening, cover_tree, decision_lists, disclosure, line_quality, near_duplicates, piece_lattice, repeated_text,
                         source_mix, token_files, token_trees, toxicity)
from kestrel.session import work_dir
from kestrel.sources.tables import load


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again."""
    return piece_lattice.encode_documents(load(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus."""
    return repeated_text.remove_repeats(load(spark, data_dir, "documents")).drop("kept_text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model fitted to the labels."""
    return toxicity.score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def recount_masked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after their personal data is masked."""
    return token_trees.count_edited(disclosure.masking_edits(load(spark, data_dir, "documents")), tokenizer_file("byte_bpe_50k.tiktoken"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by rules learned from the quality labels."""
    docs = load(spark, data_dir, "documents")
    rules = decision_lists.quality_rules(docs, load(spark, data_dir, "labels"))
    return decision_lists.apply_rules(docs.select("doc_id", "text"), rules)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data, and the terms that reveal it, in all documents."""
    return disclosure.span_report(disclosure.personal_spans(load(spark, data_dir, "documents")))


def store_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read the files back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(load(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path, with_ids=False)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents so that each source reaches its target number of words."""
    return source_mix.mix_sources(load(spark, data_dir, "documents"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings whose cosine is 0.95 or more."""
    return cover_tree.near_vectors(load(spark, data_dir, "embeddings"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings on their eight leading principal components."""
    return contour_whitening.whiten(load(spark, data_dir, "embeddings"))


def score_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, line by line, with a model fitted to the labels."""
    return line_quality.score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
