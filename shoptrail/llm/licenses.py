"""License detection using only native Spark expressions.

Templates are bucketed into levels by length. For each level, the text is split into sliding windows, so
that any passage up to 25% longer than the level's templates fits entirely in one window. MinHash LSH
retrieves candidate templates, which are verified by the exact containment of their shingles in the window.

Each window keeps only the shingles that occur in a template of its level. This cannot change containment
or lower similarity, and it filters out ordinary prose before MinHashing and shuffling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.columns import bind, text_or_empty
from shoptrail.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from shoptrail.workspace import materialize

_STRIDES_PER_WINDOW = 3
# Broadcast the template lookup tables if they hold at most this many shingles and band keys.
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and LSH settings for license detection.

    Attributes:
        shingle_words: Number of words per shingle. A word is a lowercased run of letters and digits.
        min_percent: Minimum percentage of a template's shingles that a single window must contain.
        band_rows: Number of MinHash values per band.
        max_miss: Maximum probability that a matching window shares no band with its template.
    """

    shingle_words: int = 3
    min_percent: int = 80
    band_rows: int = 2
    max_miss: float = 1e-4

    def stride(self, template_size: int) -> int:
        """Return the window stride, a power of two, for a template with ``template_size`` shingles."""
        return 2 ** max(
            0, math.ceil(math.log2(1.25 * template_size / (_STRIDES_PER_WINDOW - 1)))
        )

    def least_similarity(self, template_size: int) -> float:
        """Return the worst-case Jaccard similarity: a full window that only just meets the match threshold."""
        min_shared = math.ceil(template_size * self.min_percent / 100)
        return min_shared / (
            _STRIDES_PER_WINDOW * self.stride(template_size)
            + template_size
            - min_shared
        )

    def bands(self, template_size: int) -> int:
        """Return the number of bands needed to keep the worst-case false negative rate within ``max_miss``."""
        return math.ceil(
            math.log(
                self.max_miss,
                1 - self.least_similarity(template_size) ** self.band_rows,
            )
        )


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Find every template that matches a ``(doc_id, text)`` row, along with its best window.

    Returns ``(doc_id, template, license, terms, containment, first_word, end_word, is_best)``. Word offsets
    are zero-based and end-exclusive. Similar templates can match the same passage; ``is_best`` is false
    if every match of a template is mostly overlapped by one with more matching shingles.

    Null or empty text never matches, and rows with a null id are skipped. Rows that share an id are
    scanned separately and reported together. Other columns are ignored. A template shorter than one
    shingle raises ``ValueError``.
    """
    catalog = _TemplateCatalog(docs.sparkSession, templates, config)
    windows = materialize(_find_candidate_windows(docs, catalog))
    # The same notice appears in many documents, so deduplicate windows to hash and verify it only once.
    verified = materialize(
        catalog.verify(
            catalog.retrieve(windows.select("stride", "shingles").distinct())
        )
    )
    matched_positions = F.filter(
        "places", lambda occurrence: F.array_contains("shared", occurrence.shingle)
    ).position
    passages = windows.join(verified, ["stride", "shingles"]).select(
        "doc_id",
        "text_hash",
        "template",
        "containment",
        F.size("shared").alias("strength"),
        F.array_min(matched_positions).alias("first_word"),
        (F.array_max(matched_positions) + config.shingle_words).alias("end_word"),
    )
    flagged = _flag_best_matches(
        passages.distinct(), catalog.longest_window + config.shingle_words
    )
    negated_start = (-F.col("first_word")).alias("earliness")
    best_match = F.max(
        F.struct("is_best", "containment", negated_start, "first_word", "end_word")
    ).alias("best")
    matches = (
        flagged.groupBy("doc_id", "template")
        .agg(best_match)
        .select("doc_id", "template", "best.*")
    )
    enriched = matches.join(catalog.descriptions, "template")
    return enriched.select(
        "doc_id",
        "template",
        "license",
        "terms",
        "containment",
        "first_word",
        "end_word",
        "is_best",
    )


def build_license_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize the best ``matches`` as ``(doc_id, licenses, terms, containment)`` for every row of ``docs``.

    ``licenses`` is sorted, ``terms`` is the most restrictive category and ``containment`` is the maximum.
    For unmatched documents, the list is empty and the other two are null.
    """
    restrictiveness = F.array_position(F.lit(list(TERMS)), F.col("terms"))
    doc_licenses = (
        matches.filter("is_best")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max_by("terms", F.struct(restrictiveness, "terms")).alias("terms"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select("doc_id")
        .join(doc_licenses, "doc_id", "left")
        .withColumn("licenses", F.coalesce("licenses", F.array()))
    )


class _TemplateCatalog:
    """Lookup tables built from the license templates."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[LicenseTemplate],
        config: MatchConfig,
    ):
        self.matching = config
        fields = (
            F.lit([getattr(template, name) for template in templates]).cast(
                "array<string>"
            )
            for name in LicenseTemplate._fields
        )
        rows = F.inline(F.arrays_zip(*fields))
        templates_df = (
            spark.range(1, numPartitions=1)
            .select(rows)
            .toDF("template", "license", "terms", "text")
        )
        template_shingles = F.array_distinct(
            _shingle_hashes(F.col("text"), config.shingle_words)
        )
        table = materialize(
            templates_df.select(
                "template", "license", "terms", template_shingles.alias("wanted")
            )
        )
        sizes = sorted(
            size for (size,) in table.select(F.size("wanted")).distinct().collect()
        )
        if (
            not sizes
            or not sizes[0]
            or len({template.name for template in templates}) < len(templates)
        ):
            raise ValueError(
                f"give templates with distinct names and at least {config.shingle_words} words each"
            )
        self._bands = max(map(config.bands, sizes))
        self._is_small = (
            len(templates) * (self._bands + sizes[-1]) <= _MAX_BROADCAST_KEYS
        )
        stride_by_size = F.map_from_arrays(
            F.lit(sizes), F.lit([config.stride(size) for size in sizes])
        )
        self._table = table.withColumn("stride", stride_by_size[F.size("wanted")])
        self.longest_window = _STRIDES_PER_WINDOW * config.stride(sizes[-1])
        self.descriptions = self._lookup(table.drop("wanted"))
        self.vocabulary = self._lookup(
            self._table.select(
                "stride", F.explode("wanted").alias("shingle")
            ).distinct()
        )

    def retrieve(self, windows: DataFrame) -> DataFrame:
        """Pair each ``(stride, shingles)`` window with every ``template`` of its level that shares an LSH band."""
        index = self._table.select("template", "stride", self._band_keys("wanted"))
        banded = windows.repartition("shingles").select(
            "*", self._band_keys("shingles")
        )
        return (
            banded.join(self._lookup(index), ["stride", "band_key"])
            .drop("band_key")
            .distinct()
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that meet the containment threshold, adding their ``shared`` shingles and ``containment``."""
        joined = candidates.join(
            self._lookup(self._table.select("template", "wanted")), "template"
        )
        with_shared = joined.withColumn(
            "shared", F.array_intersect("wanted", "shingles")
        )
        num_shared = F.size("shared")
        template_size = F.size("wanted")
        matches = with_shared.filter(
            100 * num_shared >= self.matching.min_percent * template_size
        )
        return matches.withColumn("containment", num_shared / template_size).drop(
            "wanted"
        )

    def _band_keys(self, shingles_col: str) -> Column:
        def hash_band(band: Column) -> Column:
            def minhash(row: int) -> Column:
                return F.array_min(
                    F.transform(
                        shingles_col,
                        lambda shingle: F.xxhash64(band, F.lit(row), shingle),
                    )
                )

            return F.xxhash64(*map(minhash, range(self.matching.band_rows)))

        return F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(self._bands)), hash_band)
        ).alias("band_key")

    def _lookup(self, table: DataFrame) -> DataFrame:
        return F.broadcast(table) if self._is_small else table


def _shingle_hashes(text: Column, width: int) -> Column:
    """Return the hash of every ``width``-word shingle, in text order."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))
        )
        return F.transform(
            start_words,
            lambda word, i: F.xxhash64(
                word, *(words[i + offset] for offset in range(1, width))
            ),
        )

    return bind(
        F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{N}]+"), 0),
        hash_shingles,
    )


def _find_candidate_windows(docs: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Return windows containing a template shingle of their level, with their ``places`` and distinct ``shingles``."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_or_empty().alias("text")
    )
    shingles = F.posexplode(
        _shingle_hashes(F.col("text"), catalog.matching.shingle_words)
    ).alias("position", "shingle")
    shingled = texts.withColumn("text_hash", F.xxhash64("text")).select(
        "doc_id", "text_hash", shingles
    )
    in_vocabulary = shingled.join(catalog.vocabulary, "shingle")
    last_window = F.floor(F.col("position") / F.col("stride"))
    windowed = in_vocabulary.withColumn(
        "window",
        F.explode(F.sequence(last_window - (_STRIDES_PER_WINDOW - 1), last_window)),
    )
    occurrences = F.collect_set(F.struct("position", "shingle")).alias("places")
    windows = (
        windowed.groupBy("doc_id", "text_hash", "stride", "window")
        .agg(occurrences)
        .drop("window")
    )
    return windows.withColumn(
        "shingles", F.sort_array(F.array_distinct("places.shingle"))
    )


def _flag_best_matches(passages: DataFrame, max_span: int) -> DataFrame:
    neighbor_window = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy("first_word")
        .rangeBetween(-max_span, max_span)
    )
    start = F.col("first_word")
    end = F.col("end_word")

    def supersedes(neighbor: Column) -> Column:
        overlap = F.least(end, neighbor.end_word) - F.greatest(
            start, neighbor.first_word
        )
        return (neighbor.merit > F.col("merit")) & (2 * overlap > end - start)

    scored = passages.withColumn("merit", F.struct("strength", "containment"))
    neighbors = F.collect_list(F.struct("merit", "first_word", "end_word")).over(
        neighbor_window
    )
    with_neighbors = scored.withColumn("rivals", neighbors)
    return with_neighbors.withColumn("is_best", ~F.exists("rivals", supersedes)).drop(
        "rivals", "merit"
    )
