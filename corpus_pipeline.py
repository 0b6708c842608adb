"""Pipeline that filters, deduplicates (exact and near), mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and reads the full document text. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import exact_dedup, mixing, near_dedup, packing, plans, quality
from shoptrail.workspace import materialize_result


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels in ``sf_dir`` and drop the documents it rejects.

    Null text is scored as an empty string. Duplicate rows and rows with a null id are scored normally.
    If no documents are labeled, all rows are kept.
    """
    return quality.drop_low_quality(docs, plans.train_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id.

    Null and empty texts are treated as equal. Null ids sort last, and identical rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are never matched and are kept. Identical rows collapse to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents are sampled whole, at most twice, and keep their ids.

    A null source sorts last. Rows with no words are excluded, and duplicate rows count as separate documents.
    """
    return mixing.mix_sources(docs, plans.build_mix_config(docs, whole_documents=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece with its position and ``input_ids``.

    Null or empty text yields only the EOS token. Long texts are split, and duplicate rows are each packed.
    """
    sequences = packing.pack_documents(
        docs, plans.tokenizer_path(), plans.PACKING_CONFIG
    )

    def add_input_ids(piece: Column) -> Column:
        return piece.withField(
            "input_ids",
            F.slice(
                "input_ids", piece.offset.cast("int") + 1, piece.length.cast("int")
            ),
        )

    return sequences.select(
        F.inline(F.transform("pieces", add_input_ids)), "sequence_id"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
