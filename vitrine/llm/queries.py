"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import personal_data, secret_scan
from vitrine.llm.decontamination import benchmark_matches
from vitrine.llm.hilbert_shards import hilbert_shards, named_cell, size_cell
from vitrine.llm.jaccard_join import jaccard_components
from vitrine.llm.language import identify_language, train_language_model
from vitrine.llm.line_dedup import remove_repeated_lines
from vitrine.llm.personal_data import find_personal_data, train_entity_field
from vitrine.llm.piece_codec import decode_pieces, encode_pieces, read_model
from vitrine.llm.quality import judge_quality, train_quality_model
from vitrine.llm.repeated_bytes import remove_repeated_bytes
from vitrine.llm.secret_scan import find_secrets, train_secret_network
from vitrine.llm.url_rules import DEFAULT_RULES, judge_urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and a verdict for every document, from a model trained on ``labels``."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(documents, _table(spark, data_dir, "labels"))
    return judge_quality(documents, model).drop("text")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    found = identify_language(documents.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of all documents along a Hilbert curve over language, source and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", size.alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32")
    )
    coordinates = [named_cell(F.col("lang")), named_cell(F.col("source")), size_cell(F.col("size"))]
    return hilbert_shards(documents, coordinates, shards=16, key="doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, rule string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the corpus."""
    return remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of ``benchmark``, with the share of each item they have."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: 90% or more of their three-word shingles in common."""
    return jaccard_components(_table(spark, data_dir, "documents"), words=3, percent=90)


def _span_digest(found: DataFrame, kinds: list[str], added_kinds: list[str]) -> DataFrame:
    """``pattern_spans`` counted by kind and hashed, and all spans as text, by start and then by kind."""

    def listed(spans: Column) -> Column:
        order = F.array(*[F.lit(k) for k in [*kinds, *added_kinds]])
        keyed = F.transform(
            spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))
        )
        parts = F.transform(
            F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        )
        return F.array_join(parts, ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[counted(kind) for kind in kinds],
        F.sha2(listed(F.col("pattern_spans")), 256).alias("base_sha256"),
        listed(F.concat("pattern_spans", "added_spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digest(find_personal_data(documents, train_entity_field(documents)), personal_data.KINDS, [])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of passwords, tokens and keys in every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_secret_network(documents))
    return _span_digest(found, secret_scan.KINDS, [secret_scan.OTHER])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as tokenizer piece ids, and whether decoding them restores its text."""
    model = read_model()
    encoded = encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    restored = decode_pieces(F.col("token_ids"), model).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", restored.alias("restored"))


def byte_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
