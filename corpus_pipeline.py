"""Prepares a text corpus for training: five stages, each over all that the one before it kept.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes every result as
Parquet in the shared folder and gives it to the next stage.  ``docs`` has the columns of the folder's
``documents`` table, and so has the result of every stage but the last, which has the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm.decontaminate import find_contamination
from dexlens.llm.language_id import UNDETERMINED, fit_profiles, identify_language
from dexlens.llm.repeats import build_repeat_table, mark_repeats
from dexlens.llm.simhash import near_duplicates
from dexlens.llm.storage import stored
from dexlens.llm.word_bpe import build_word_table, encode_texts


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``docs``."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row in a last column, since ids may be shared or null; and its name.

    Stored, so that every later reading finds the same numbers.
    """
    row = _free(docs, "_row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: null texts and texts without letters.

    Without a labelled document no language can be learned, and the letters alone decide.
    """
    profiles = fit_profiles(docs)
    if not profiles.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = _free(docs, "_language")
    found = identify_language(docs, profiles, name=language, score=_free(docs, "_likeness"))
    return found.where(F.col(language) != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the one with the smallest id, null being the largest."""
    rows, row = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicates(rows.select(order.alias("_order"), "text"), key="_order", words=4, radius=4)
    first = groups.where("_order.row = component_id.row").select(F.col("_order.row").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur more than once; a character cut in two goes too.

    ``n_chars`` follows the text.  A document that consists of such passages stays, with an empty text.
    """
    spans, kept = _free(docs, "_repeats"), _free(docs, "_kept")
    marked = mark_repeats(docs, build_repeat_table(docs, size=200), spans=spans, kept=kept, whole=True)
    text = F.when(F.size(spans) > 0, F.col(kept).cast("string")).otherwise(F.col("text"))
    cut = marked.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    rows, row = _numbered(docs)
    found = find_contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key=row, size=10)
    return rows.join(found.where("n_hit = 0").select(row), row, "left_semi").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that decodes from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, build_word_table(docs, vocabulary), decode_with=vocabulary)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
