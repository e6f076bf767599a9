"""The text jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.llm import byte_pairs, chat, divergence, exact, language, licences, main_text, merkle, neighbours, packing, simhash, token_files, toxicity

SEQUENCE_TOKENS = 1024
PACKING_END_ID = 2
FILE_END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of identical texts and whether it stays."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest document it is linked to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, PACKING_END_ID)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """``pack_documents`` over the documents table."""
    return pack_documents(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.identify(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and report, from the files, where each one lies."""
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), FILE_END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = neighbours.usable(table(spark, folder, "embeddings"))
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = byte_pairs.round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from what can be read back out of them."""
    chats = chat.read_chats(chat.format_chats(chat.replies_from_turns(turns)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents, with the family of each."""
    return licences.scan(table(spark, folder, "documents"))


def manifest_check(docs: DataFrame) -> DataFrame:
    """A manifest of the documents, and whether the received copy of each one agrees with it.

    The copy's text is in the column ``received_text``; its other columns are taken as they are.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        "doc_id", "source", merkle.row_digest(*fields, "text").alias("leaf"), merkle.row_digest(*fields, "received_text").alias("received")
    )
    checked = merkle.prove(leaves, "leaf", group="source", order="doc_id").withColumn("folded_root", merkle.folded_root("received", "proof"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of terms is from the other sources of its language, and its most typical terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, also where words are disguised."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
