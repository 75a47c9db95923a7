"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the stage before kept and returns those it
keeps, in the same columns; the last returns them as tokenizer pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import without_benchmark
from vitrine.llm.jaccard_join import without_near_copies
from vitrine.llm.line_dedup import remove_repeated_lines
from vitrine.llm.piece_codec import decode_pieces, encode_pieces, read_model
from vitrine.llm.quality import judge_quality, train_quality_model
from vitrine.session import limit_batches, scratch_path, small_batches

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """``stage`` for a session whose batches stay small, as its result is computed by the caller."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, sf_dir)

    return limited


@_in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or are poor or toxic to the classifiers trained on ``labels``."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model).where("kept").select(docs.columns)


@_in_small_batches
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that occurred before; drop documents of which nothing is left."""
    cut = remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


@_in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80% or more of their five-word shingles in common."""
    return without_near_copies(docs).select(docs.columns)


@_in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


@_in_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids; ``restored`` says whether decoding them gives the text again."""
    model = read_model()
    restored = decode_pieces(F.col("token_ids"), model).eqNullSafe(F.col("text"))
    return encode_pieces(docs, model).withColumn("restored", restored).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next stage.

    The session's batch size is as before afterwards.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    with small_batches(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs
