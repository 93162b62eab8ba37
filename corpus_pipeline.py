"""From raw documents to training tokens, in stages that are each written and read again.

A stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns
of ``docs``: doc_id, text, lang, source, n_chars and any others, which pass through unread,
whatever their names. An empty table gives an empty one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import byte_pairs, language_id, queries, shingle_join, source_mixing, surrogates
from hirelens.sources import shared_folder


#: The columns that the stages read.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns beyond ``COLUMNS`` in one, ``others``, so that none clashes with a stage's own."""
    others = [c for c in docs.columns if c not in COLUMNS]
    return docs.select(*COLUMNS, *([F.struct(*others).alias("others")] if others else []))


def _unpacked(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again."""
    return docs.select(*[F.col(c) if c in COLUMNS else F.col("others")[c].alias(c) for c in like.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; texts that are null or have no letter go. The network learns from ``docs``."""
    network = language_id.train_language_model(docs)
    found = language_id.identify_languages(_packed(docs), network)
    return _unpacked(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of rows with the same id, one stays; rows without an id go.
    """
    kept = shingle_join.near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    # Both steps deal the rows out by id, so the second moves none.
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = surrogates.replace_personal_data(_packed(docs), queries.surrogate_key())
    return _unpacked(replaced.withColumn("n_chars", F.length("text").cast("long")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; the repeats have the same id."""
    mixed = source_mixing.mix_sources(_packed(docs))
    return _unpacked(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with the text that they decode to."""
    return byte_pairs.encode(docs, queries.tokenizer_file(), decoded=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; each leaves a Parquet table in the shared folder."""
    target = os.path.join(shared_folder(spark), "hirelens", "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for number, (name, stage) in enumerate(STAGES, 1):
        written = os.path.join(target, f"{number}_{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
