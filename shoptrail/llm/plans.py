"""Predefined corpus queries over a directory of Parquet tables, with equivalent reference SQL where available."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    audits,
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    packing,
    pii,
    quality,
    url_filter,
    vector_search,
)
from shoptrail.llm.pii_patterns import BASE_KINDS
from shoptrail.llm.rule_ensemble import RuleEnsemble
from shoptrail.sources.tables import table_path

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
PACKING_CONFIG = packing.PackingConfig(end_id=1, capacity=2048)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """Return the URI of the vocabulary file under ``TOKENIZER_DIR`` on the driver's local filesystem."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}"


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality rule ensemble on labeled documents, excluding the holdout split."""
    return quality.fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_mix_config(
    docs: DataFrame, whole_documents: bool = False
) -> mixing.MixConfig:
    """Configure a mix of 150% of the corpus, cycling weights 5, 2, 1 over the sorted sources, capped at two epochs."""
    sources = [source for (source,) in docs.select("source").distinct().collect()]
    weights = dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    return mixing.MixConfig(
        weights, volume=1.5, max_repeats=2, whole_documents=whole_documents
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by quantized inner product, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", vector_search.quantize(F.col("embedding")).alias("vector")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.find_top_inner_products(vectors_df, queries_df, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive terms."""
    docs = read_table(spark, data_dir, "documents")
    report_df = licenses.build_license_report(docs, licenses.find_licenses(docs))
    license_names = F.array_join("licenses", ",").alias("licenses")
    return report_df.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        license_names,
        "terms",
        "containment",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the mix from ``build_mix_config``."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(docs, build_mix_config(docs))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical record among its exact duplicates after whitespace normalization."""
    return exact_dedup.label_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(docs, train_quality_model(docs, data_dir))
    prediction = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 80% Jaccard similarity threshold on word bigrams."""
    return near_dedup.label_near_duplicates(
        read_table(spark, data_dir, "documents"),
        near_dedup.SimilarityConfig(shingle_words=2),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of its base spans."""

    def serialize_spans(column_name: str) -> Column:
        return F.array_join(
            F.transform(
                column_name,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = pii.detect_pii(read_table(spark, data_dir, "documents"))
    with_base_df = spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    )
    digest = F.sha2(serialize_spans("base"), 256).alias("base_sha256")
    return with_base_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's host, path, matching rule and verdict."""
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position and checksum of each piece."""
    sequences_df = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(), PACKING_CONFIG
    )
    return audits.list_packed_pieces(sequences_df)
