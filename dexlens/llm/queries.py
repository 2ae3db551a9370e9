"""Runnable jobs: each applies one operator to a folder's ``documents``, ``pages`` or ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm.decontaminate import find_contamination
from dexlens.llm.kneser_ney import fit_bigrams, score_texts
from dexlens.llm.language_id import fit_profiles, identify_language
from dexlens.llm.max_score import top_inner_products, whole_numbers
from dexlens.llm.page_text import deduce_templates, extract_text
from dexlens.llm.repeats import build_repeat_table, mark_repeats
from dexlens.llm.simhash import near_duplicates
from dexlens.llm.token_alignment import align_tokens
from dexlens.llm.token_counts import count_tokens
from dexlens.llm.word_bpe import build_word_table, encode_texts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = fit_profiles(docs.where(_fold(4) != 2))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by 200-byte strings that occur elsewhere too, and a digest
    of what is left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_repeats(docs, build_repeat_table(docs, size=200))
    return marked.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("repeats", F.lit(0).cast("long"), lambda n, span: n + span.length).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How ordinary every document reads to a bigram model that nine tenths of them train."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_bigrams(docs.where(_fold(10) != 0))
    scores = score_texts(docs, model)
    held_out, trained = (_fold(10) == 0).alias("held_out"), F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", trained, "base_score", "score")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare runs by."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = _vocabulary("word_bpe_49k.json")
    decoded = encode_texts(docs, build_word_table(docs, vocabulary), decode_with=vocabulary)
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over 1,024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), limit=1024)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most 4 of 64 bits apart."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every hundredth vector among all others."""
    vectors = whole_numbers(_table(spark, folder, "embeddings"))
    return top_inner_products(vectors, "vec_id % 100 = 0", k=10)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, and of which items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without its host's template."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = extract_text(pages, deduce_templates(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its token pairs are."""
    docs = _table(spark, folder, "documents")
    return align_tokens(docs, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
