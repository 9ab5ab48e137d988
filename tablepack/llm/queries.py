"""Ready-to-run corpus jobs over a folder of tables: (spark, root) -> DataFrame.

Vocabulary files come from the folder that TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.llm import impact_search, mixing, ngram_join, pieces, pii_crf, polytope_search, quality_cnn, toxicity_svm
from tablepack.llm.common import staged
from tablepack.llm.token_rollup import TokenRollup
from tablepack.session import new_work_dir
from tablepack.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer: all documents as the first batch of a new rollup."""
    rollup = TokenRollup(spark, new_work_dir(spark, "token-rollup"))
    entered = read_table(spark, root, "documents").select(F.lit(1).alias("sign"), "source", "lang", "text")
    rollup.apply("documents", entered, vocabulary("byte_bpe_50k.tiktoken"), "byte-bpe-50k")
    return rollup.totals()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether its text comes back from them exactly."""
    model = vocabulary("piece_bpe_32k.model")
    return pieces.round_trips(staged(pieces.encode_texts(read_table(spark, root, "documents"), model), "pieces"), model)


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 rows with the highest whole-number inner product for every 50th vector."""
    return impact_search.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share at least 90% of their three-word shingles."""
    return ngram_join.ngram_groups(read_table(spark, root, "documents"), 3, (9, 10))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, no source more than twice."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows found for every 20th vector."""
    return polytope_search.near_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_cnn.QualityModel:
    sample, prior = quality_cnn.labelled_sample(docs, labels, "quality", quality_cnn.SAMPLE_PER_CLASS)
    return quality_cnn.train(sample.text.to_list(), sample.label.to_numpy(np.float32), prior)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_cnn.quality_scores(docs, quality_model(docs, read_table(spark, root, "labels")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data each document holds by fixed patterns, and where all of it is (kind:start:end)."""
    found = pii_crf.personal_data(read_table(spark, root, "documents"))

    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in pii_crf.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("patterns"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sample, _ = quality_cnn.labelled_sample(docs, read_table(spark, root, "labels"), "toxic",
                                            toxicity_svm.SAMPLE_PER_CLASS)
    return toxicity_svm.toxicity_scores(docs, toxicity_svm.train(sample.text.to_list(), sample.label.to_numpy()))
