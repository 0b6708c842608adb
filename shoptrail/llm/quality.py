"""Classify document quality with a small, interpretable rule ensemble over text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED, uniform
from shoptrail.llm.columns import bind, text_or_empty, words
from shoptrail.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from shoptrail.workspace import materialize, scratch_block

MIN_SCORE = 0.3

# In most space-delimited languages, words up to this length are mainly function words.
_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column) -> Column:
    """Compute a struct of non-null features over the full text. Ratios with a zero denominator are 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def compute_counts(components: Column) -> Column:
        tokens = components.tokens
        lines = components.lines
        special_chars = components.marks

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(special_chars, f"[^{char_class}]+", ""))

        counts = {
            "characters": F.length(text),
            "words": F.size(tokens),
            "distinct_words": F.size(F.array_distinct(tokens)),
            "short_words": F.size(
                F.filter(tokens, lambda word: F.length(word) <= _SHORT_WORD_LENGTH)
            ),
            "echoes": F.size(
                F.filter(tokens, lambda word, index: word == F.get(tokens, index - 1))
            ),
            "lines": F.size(lines),
            "distinct_lines": F.size(F.array_distinct(lines)),
            "marks": F.length(special_chars),
            "capitals": count_chars(r"\p{Lu}"),
            "digits": count_chars(r"\p{N}"),
            "punctuation": count_chars(".,;:?"),
        }
        return _named_struct(counts)

    def compute_features(counts: Column) -> Column:
        num_symbols = (
            counts.marks - counts.capitals - counts.digits - counts.punctuation
        )
        features = {
            "words": counts.words.cast("double"),
            "characters_per_word": safe_divide(counts.characters, counts.words),
            "words_per_line": safe_divide(counts.words, counts.lines),
            "distinct_word_share": safe_divide(counts.distinct_words, counts.words),
            # Unlike the type-token ratio above, this barely decreases with length for well-formed prose.
            "vocabulary_exponent": safe_divide(
                F.log1p(counts.distinct_words), F.log1p(counts.words)
            ),
            "short_word_share": safe_divide(counts.short_words, counts.words),
            "echoed_word_share": safe_divide(counts.echoes, counts.words),
            "distinct_line_share": safe_divide(counts.distinct_lines, counts.lines),
            "capital_share": safe_divide(counts.capitals, counts.characters),
            "digit_share": safe_divide(counts.digits, counts.characters),
            "punctuation_share": safe_divide(counts.punctuation, counts.characters),
            "symbol_share": safe_divide(num_symbols, counts.characters),
        }
        return _named_struct(features)

    components = {
        "tokens": words(text),
        "lines": F.array_remove(F.split(text, "\n"), ""),
        # Strip lowercase letters, caseless letters and whitespace so the character counts scan a shorter string.
        "marks": F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", ""),
    }
    return bind(bind(_named_struct(components), compute_counts), compute_features)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> RuleEnsemble:
    """Fit a quality model on the ``(doc_id, text)`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled using a seeded hash of the ID. Other label values and
    labels with no matching document are ignored. Rows are deduplicated by ID, taking the minimum label
    and text. If either class is missing, the model predicts a constant score.
    """
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(
        uniform(["doc_id"], seed), "doc_id"
    ).limit(max_examples)
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    train_df = texts_df.groupBy("doc_id", "label").agg(
        text_statistics(F.min("text")).alias("statistics")
    )
    with scratch_block(docs.sparkSession):
        return fit_rule_ensemble(materialize(train_df), seed=seed)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, computed solely from each row's full ``text``.

    Null text is treated as empty. Rows, including duplicates, are scored independently without a
    shuffle. An existing ``score`` column is overwritten, and all other columns are preserved.
    """
    return docs.withColumn("score", _quality_score(model))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(_quality_score(model) >= min_score)


def _quality_score(model: RuleEnsemble) -> Column:
    return bind(text_statistics(text_or_empty()), model.probability)


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
