"""The operators applied to a folder of corpus tables; each query takes (spark, folder) or a table.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html). Queries that need a tokenizer read ``byte_bpe_50k.json`` in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    byte_pairs,
    chat_format,
    hard_negatives,
    language_id,
    licence_rules,
    main_text,
    merkle_manifest,
    shingle_join,
    source_mixing,
    surrogates,
    token_files,
    vector_near_copies,
    vector_search,
)
from hirelens.sources import shared_folder


def tokenizer_file() -> str:
    """The byte-level tokenizer that the queries use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never saw a quarter of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    table = _table(spark, folder, "embeddings")
    return vector_search.top_k(table.where(F.col("vec_id") % 50 == 0), table, k=5)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Digests of what the formatted text of each conversation (``conv_id, turn, role, text``) gives back."""
    parts = messages.select("conv_id", "turn", "role", chat_format.text_parts(F.col("text")).alias("parts"))
    formatted = chat_format.format_conversations(parts)
    read = formatted.select(
        "conv_id",
        "formatted",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_format.read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = source_mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the embeddings."""
    return vector_near_copies.near_copies(_table(spark, folder, "embeddings"), cosine=0.9)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of all documents, and where each document's ids are in them."""
    files = os.path.join(shared_folder(spark), "hirelens", "token_files", uuid.uuid4().hex)
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file(), files)
    found = token_files.read_token_files(spark, files)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the documents."""
    return shingle_join.near_copies(_table(spark, folder, "documents"), percent=75)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return token_digests(_table(spark, folder, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each document."""
    tokens = byte_pairs.encode(docs, tokenizer_file(), decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), surrogate_key())


def surrogate_key() -> str:
    """The secret behind the surrogates: environment variable SURROGATE_KEY, or a public default for trials."""
    return os.environ.get("SURROGATE_KEY", "trial")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or contains."""
    return licence_rules.find_licences(_table(spark, folder, "documents"))


def negatives_of_hundredth(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of ``vectors`` (``vec_id, embedding, label``)."""
    return hard_negatives.mine(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Whether the ``received_text`` of each document still leads to the root of a manifest of all ``docs``.

    The manifest is made from the columns of ``documents``, with one tree for each language.
    """
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    received = merkle_manifest.row_digest(*known, F.col("received_text"))
    leaf = merkle_manifest.row_digest(*known, F.col("text"))
    proven = merkle_manifest.prove(docs.withColumn("received", received), leaf, "lang", "doc_id", keep=("doc_id", "received"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        merkle_manifest.fold(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
