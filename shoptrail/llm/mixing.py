"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source is hash-partitioned into shards. A shard's documents, in seeded random order, form a cyclic
stream that is split into fixed-size blocks. The block budget is allocated across sources, then across each
source's shards. Each shard samples its quota as one contiguous range of blocks from a seeded offset, which
truncates at most two documents and repeats none until all have been sampled once.

Only shard sizes are collected to the driver for allocation, and the number of shards per source is capped.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from shoptrail.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    text_or_empty,
    row_struct,
    word_count,
)
from shoptrail.operators.skew import join_skewed
from shoptrail.workspace import materialize, create_local_df

# Limits the size of the quota table. Past this cap, a source gets larger shards rather than more of them.
_MAX_SHARDS_PER_SOURCE = 4096
_QUOTA_SCHEMA = "source string, shard int, shard_size long, source_size long, target double, blocks long"

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    Attributes:
        weights: Weight of each source, with None for rows whose source is null. Unlisted sources get zero.
        volume: Word count of the mix, as a multiple of the input word count.
        max_repeats: Maximum times a word may be sampled. A source's shortfall goes to the others by weight.
        block_words: Number of words per block, the unit of allocation.
        shard_documents: Target number of documents per shard.
        whole_documents: Whether to keep or drop boundary documents whole instead of truncating them.
            A document is kept if its middle word is in the sampled range.
    """

    weights: Mapping[Source, float]
    volume: float = 1.0
    max_repeats: int = 1
    block_words: int = 16
    shard_documents: int = 256
    whole_documents: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min([self.volume, *self.weights.values()]) < 0:
            raise ValueError("weights and volume must not be negative")
        if min(self.max_repeats, self.block_words, self.shard_documents) < 1:
            raise ValueError(
                "max_repeats, block_words and shard_documents must be positive"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the word ranges to sample from every ``(doc_id, source, text)`` row.

    Returns ``(doc_id, source, size, source_size, target, taken, takes)``, measured in words. ``target``
    is per source. ``takes`` holds a ``(first, words)`` range for each time the document is sampled, and
    ``taken`` is their total length. The result depends only on the rows and the config, not on partitioning.

    Null or blank text has size 0 and is never sampled. A null source is treated as its own source. Duplicate
    rows count as separate documents, and null ids get no special handling. Other columns are ignored, and
    empty input produces empty output.
    """
    planned = _with_takes(materialize(docs.select(*_doc_size_columns())), config)
    sampled_words = F.aggregate(
        "takes", F.lit(0).cast("long"), lambda acc, span: acc + span.words
    )
    return planned.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "takes",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix: one row, with all input columns, for each range in the ``takes`` from ``plan_mix``.

    Partially sampled text is truncated to its word range. Rows are reordered to spread out a document's repeats.
    """
    planned = _with_takes(docs.select(row_struct(), *_doc_size_columns()), config)
    samples = planned.select(
        "row", "doc_id", "size", F.posexplode("takes").alias("use_no", "take")
    )
    text, span = F.col("row.text"), F.col("take")
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    excerpt = F.array_join(
        F.slice(
            words_with_whitespace, span.first.cast("int") + 1, span.words.cast("int")
        ),
        "",
    )
    output_row = F.col("row").withField(
        "text", F.when(span.words == F.col("size"), text).otherwise(excerpt)
    )
    reordered = samples.sortWithinPartitions(
        _seeded_hash(config, "scatter", "doc_id", "use_no")
    )
    return reordered.select(output_row.alias("row")).select("row.*")


def _doc_size_columns() -> list[Column]:
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    return [
        F.col("doc_id"),
        source_key.alias("origin"),
        word_count(text_or_empty()).alias("size"),
    ]


def _with_takes(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    sharded = _with_shards(sized_docs, config)
    shard_sizes: dict[Source, dict[int, int]] = {}
    for (source,), shard, size in (
        sharded.groupBy("origin", "shard").sum("size").collect()
    ):
        shard_sizes.setdefault(source, {})[shard] = size
    quotas = _key_by_origin(
        create_local_df(
            sized_docs.sparkSession,
            _compute_shard_quotas(shard_sizes, config),
            _QUOTA_SCHEMA,
        )
    )
    shard_window = Window.partitionBy("origin", "shard").orderBy(
        _seeded_hash(config, "order", "doc_id"), "doc_id", "size"
    )
    word_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    positioned = sharded.withColumn("position", word_offset).join(
        quotas, ["origin", "shard"]
    )
    return positioned.withColumn(
        "takes", F.when(F.col("size") > 0, _take_ranges(config)).otherwise(F.array())
    )


def _with_shards(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    shard_counts = [
        (
            source,
            min(_MAX_SHARDS_PER_SOURCE, math.ceil(num_docs / config.shard_documents)),
        )
        for (source,), num_docs in sized_docs.groupBy("origin").count().collect()
    ]
    lookup = _key_by_origin(
        create_local_df(
            sized_docs.sparkSession, shard_counts, "source string, shards int"
        )
    )
    shard = F.pmod(_seeded_hash(config, "shard", "doc_id"), F.col("shards")).cast("int")
    return join_skewed(sized_docs, lookup, ["origin"]).withColumn("shard", shard)


def _compute_shard_quotas(
    shard_sizes: Mapping[Source, Mapping[int, int]], config: MixConfig
) -> Iterator[tuple]:
    """Yield one quota table row per shard."""

    def get_max_blocks(size: int) -> int:
        return math.ceil(Fraction(size * config.max_repeats, config.block_words))

    sources = sorted(shard_sizes, key=lambda source: (source is None, source))
    sizes = [sum(shard_sizes[source].values()) for source in sources]
    weights = [config.weights.get(source, 0) for source in sources]
    budget = Fraction(config.volume) * sum(sizes)
    targets = allocate_capped_shares(
        budget, weights, [size * config.max_repeats for size in sizes]
    )
    source_blocks = allocate_sainte_lague(
        round(sum(targets) / config.block_words),
        targets,
        list(map(get_max_blocks, sizes)),
    )
    for source, size, target, num_blocks in zip(sources, sizes, targets, source_blocks):
        shards, word_counts = zip(*sorted(shard_sizes[source].items()))
        caps = list(map(get_max_blocks, word_counts))
        # A source at its repeat limit is sampled in full, including each shard's final partial block.
        quotas = (
            caps
            if target == size * config.max_repeats
            else allocate_sainte_lague(num_blocks, word_counts, caps)
        )
        for shard, shard_size, quota in zip(shards, word_counts, quotas):
            yield source, shard, shard_size, size, float(target), quota


def _take_ranges(config: MixConfig) -> Column:
    """Return a document's word ranges within its shard's sampled blocks, at most one per pass over the shard."""
    size = F.col("size")
    shard_size = F.col("shard_size")
    first_block = F.pmod(
        _seeded_hash(config, "start", "origin", "shard"),
        F.ceil(shard_size / config.block_words),
    )
    sample_start = first_block * config.block_words
    sample_end = sample_start + F.least(
        F.col("blocks") * config.block_words, shard_size * config.max_repeats
    )

    def get_span(epoch: Column) -> Column:
        def count_words_before(boundary: Column) -> Column:
            offset = boundary - epoch * shard_size - F.col("position")
            if config.whole_documents:
                return F.when(2 * offset > size, size).otherwise(0)
            return F.least(F.greatest(offset, F.lit(0)), size)

        start = count_words_before(sample_start)
        return F.struct(
            start.alias("first"),
            (count_words_before(sample_end) - start).alias("words"),
        )

    epochs = F.sequence(F.lit(0), F.lit(config.max_repeats))
    return F.filter(F.transform(epochs, get_span), lambda span: span.words > 0)


def _key_by_origin(df: DataFrame) -> DataFrame:
    return df.withColumn("origin", F.struct("source")).drop("source")


def _seeded_hash(config: MixConfig, salt: str, *key_cols: str) -> Column:
    return F.xxhash64(F.lit(config.seed), F.lit(salt), *key_cols)
