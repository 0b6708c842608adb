"""A sparse ensemble of conjunctive rules (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008)."""

import json
import math
import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.ml.linear import sigmoid
from shoptrail.workspace import materialize

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_THRESHOLDS_PER_STATISTIC = 512


class Condition(NamedTuple):
    """A threshold predicate on a single statistic."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(self, statistics: Column) -> Column:
        """Check whether a struct of statistics satisfies the condition."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a single column expression over a struct of statistics."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return sigmoid(
            F.aggregate(
                F.array(F.lit(self.intercept), *terms),
                F.lit(0.0),
                lambda acc, term: acc + term,
            )
        )

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]


def fit_rule_ensemble(
    train_df: DataFrame,
    num_trees: int = 24,
    max_depth: int = 4,
    penalty: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> RuleEnsemble:
    """Fit a rule ensemble on a bounded sample with a 0/1 ``label`` and a struct of non-null ``statistics``.

    Every root-to-node path in a shallow random forest is a candidate rule. Lasso logistic regression with
    regularization strength ``penalty / sqrt(num_rows)`` weights the rules and drops most of them. If either
    class is missing, the model has no rules and predicts the smoothed positive rate for every row.
    """
    num_rows, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    baseline_model = RuleEnsemble(
        math.log((num_positives + 1) / (num_rows - num_positives + 1)), {}
    )
    if num_positives in (0, num_rows):
        return baseline_model

    feature_names = train_df.schema["statistics"].dataType.names
    features_df = _to_ordered_features(
        train_df.select("label", F.array("statistics.*").alias("values"))
    )
    forest = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=_THRESHOLDS_PER_STATISTIC,
        minInstancesPerNode=2,
        seed=seed,
    ).fit(features_df)
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in parse_tree_paths(tree.toDebugString, feature_names)
        }
    )
    if not rules:
        return baseline_model
    # Aggregate examples with the same label and matching rules into one weighted row. Rule indicators are
    # not standardized, so low-support rules are penalized more heavily.
    pattern_counts_df = (
        features_df.select("label", _indicators(rules, feature_names).alias("values"))
        .groupBy("label", "values")
        .count()
    )
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=penalty / math.sqrt(num_rows),
        standardization=False,
        weightCol="count",
        tol=1e-5,
    ).fit(_to_ordered_features(pattern_counts_df))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_paths(debug_string: str, feature_names: Sequence[str]) -> Iterator[Rule]:
    """Parse an MLlib tree's indented debug string and yield the rule leading to each non-root node."""
    path: list[tuple[int, Condition]] = []
    for indent, feature_index, comparison, threshold in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    feature_names[int(feature_index)],
                    comparison == ">",
                    float(threshold),
                ),
            )
        )
        # For the same statistic and direction, the deeper split is always the tighter bound.
        tightest_bounds = {
            (condition.statistic, condition.above): condition for _, condition in path
        }
        yield tuple(sorted(tightest_bounds.values()))


def _to_ordered_features(df: DataFrame) -> DataFrame:
    """Sort rows into one partition and vectorize ``values`` as ``features``.

    Sorting keeps training deterministic, since sampling and summation depend on row order.
    """
    sorted_df = materialize(df.repartition(1).sortWithinPartitions(df.columns))
    return sorted_df.coalesce(1).withColumn(
        "features", array_to_vector(F.col("values").cast("array<double>"))
    )


def _indicators(rules: Sequence[Rule], feature_names: Sequence[str]) -> Column:
    """Return a boolean array indicating which rules a row's ``values`` satisfy.

    Passing hundreds of candidate rules as data is faster than compiling them as expressions.
    """
    rule_specs = [
        [
            {
                **condition._asdict(),
                "statistic": feature_names.index(condition.statistic),
            }
            for condition in rule
        ]
        for rule in rules
    ]
    rules_array = F.from_json(
        F.lit(json.dumps(rule_specs)),
        "array<array<struct<statistic: int, above: boolean, threshold: double>>>",
    )

    def is_satisfied(condition: Column) -> Column:
        return (
            F.col("values")[condition.statistic] > condition.threshold
        ) == condition.above

    return F.transform(rules_array, lambda rule: F.forall(rule, is_satisfied))


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))
