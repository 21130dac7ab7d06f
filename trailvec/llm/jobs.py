"""The language-model operators applied to a folder of tables, with their production settings.

Each job takes the session and the folder that holds ``documents.parquet`` and
its companions, and works on every row and every whole text.  Tokenizer files
lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import output_root
from trailvec.llm.alignment import align_tokenizers
from trailvec.llm.edited_texts import compare_edits
from trailvec.llm.fertility import judge_fertility
from trailvec.llm.language_id import fit_language_model, identify_languages
from trailvec.llm.language_id import labelled_sample as language_sample
from trailvec.llm.mixing import mix_sources
from trailvec.llm.near_copies import near_copy_groups
from trailvec.llm.packing import pack_documents
from trailvec.llm.personal_data import FORMS, find_personal_data
from trailvec.llm.quality import QualityModel, fit_quality_model, labelled_sample, score_quality
from trailvec.llm.simhash import near_duplicates
from trailvec.llm.token_counts import count_tokens
from trailvec.llm.token_files import token_checksums, write_token_files
from trailvec.llm.url_reputation import judge_urls
from trailvec.sources.tables import read_table

SEQUENCE_TOKENS = 2048
LEAST_QUALITY = 0.3
#: Parts of the web that are known to be wanted or not, by host and beginning of the path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    pieces = pack_documents(documents, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def written_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as Parquet files and returns each document as read back."""
    path = f"{output_root(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_checksums(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token fertility, repetition counts and verdict of every document."""
    return fertility(read_table(spark, data_dir, "documents"))


def fertility(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    return judge_fertility(documents, tokenizer_file("piece_bpe_32k.model"), id_column)


def crc_remainder(column: str, divisor: int) -> Column:
    """Fold of a row: the checksum of its id as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones; the other fifth is held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents.select("doc_id", "text"), quality_model(spark, documents, data_dir))
    return scored.select("doc_id", F.coalesce(crc_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> QualityModel | None:
    labels = read_table(spark, data_dir, "labels")
    return fit_quality_model(labelled_sample(documents, labels, "quality", crc_remainder("doc_id", 5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them; the last quarter is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_language_model(language_sample(documents.where(~held_out)))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def edited_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document beside those of its half-replaced copy and of the next document, and its group of near copies."""
    documents = read_table(spark, data_dir, "documents")
    return compare_edits(documents, groups=near_copy_groups(documents))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a reading order that holds each source near its target share."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(documents).select("doc_id", "source", "mix_slot", "mix_place")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def personal_data_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each kind every document holds, where they stand, and where terms that disclose them do."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "personal_data")
    listed = lambda rows: F.array_join(F.transform(rows, lambda r: F.concat_ws(":", r["kind"], r["start"], r["end"])), ",")
    base = F.filter("personal_data", lambda r: r["kind"] != "term")
    kinds = F.transform("personal_data", lambda r: r["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies cover every document, and how usual their links are in all documents."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
