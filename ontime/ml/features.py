"""Transform model inputs into seven scaled numeric features.

The features are the frequency ranks of origin, destination and carrier, the distance, the hour, the
month and the origin's mean delay. All fitted statistics can be derived from per-value totals of each
input, so fitting is one aggregation over the weighted, aggregated examples. MLlib's indexer, imputer and
scaler do not support sample weights and would each need a pass over all flights.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.errors import NoTrainingDataError
from ontime.functions.measures import sum_columns, has_multiple_values, weighted_mean
from ontime.ml.examples import (
    MINUTES,
    NUMERIC_INPUTS,
    ORIGIN_MEAN,
    WEIGHT,
    example_aggregates,
)
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import Sized, materialize
from ontime.operators.ordering import OrderedGroups, in_order, row_count, sum_of
from ontime.operators.quantiles import MEDIAN, quantile
from ontime.plans.cleaning import ROUTE_CODES, filter_complete_routes
from ontime.sources.folders import Folder
from ontime.sources.tables import publish_table

# Features derived from a categorical code, mapped to their source columns.
INDEX_COLUMNS = {f"{column}_idx": column for column in ROUTE_CODES}
_ENCODED_FEATURE_SOURCES = {**INDEX_COLUMNS, ORIGIN_MEAN: "origin"}

FEATURES = (*INDEX_COLUMNS, *NUMERIC_INPUTS, ORIGIN_MEAN)
SCALED_FEATURES = tuple(f"{feature}_scaled" for feature in FEATURES)
VECTOR_COLUMN = "features"

_FOLDER = "feature_steps"
_DICTIONARY_SCHEMA = "feature string, code string, idx bigint, mean_delay double"
_STATISTICS_FILE = "_statistics.json"


@dataclass(frozen=True)
class FeatureSteps:
    """Fitted feature pipeline that supports both batch and streaming DataFrames and never drops rows.

    ``dictionary`` maps each known code to its index and mean delay. ``fallbacks`` holds the imputation values for
    null or unseen inputs: the next unused index for codes, the lower median for numeric inputs, and the overall
    mean for the origin's mean delay. ``deviations`` holds the sample standard deviations, 0 for constant features.
    """

    dictionary: Sized
    fallbacks: dict[str, float]
    deviations: dict[str, float]

    @property
    def spark(self) -> SparkSession:
        """The Spark session in which the pipeline was fitted or loaded."""
        return self.dictionary.frame.sparkSession

    @classmethod
    def fit(cls, agg_examples: DataFrame) -> FeatureSteps:
        """Fit the pipeline on the output of :func:`ontime.ml.examples.aggregate_examples`."""
        weight, value = F.col(WEIGHT), F.col("value")
        value_expr = (
            F.when(_is_index_feature(), F.col("idx"))
            .when(_is_numeric_feature(), F.col("number"))
            .otherwise(F.col("mean_delay"))
        )
        feature_values = materialize(
            _rank_feature_values(agg_examples, FEATURES)
            .with_columns(mean_delay=F.col(MINUTES) / weight)
            .with_columns(value=value_expr)
            .with_totals(group_rows=sum_of(weight), group_sum=sum_of(weight * value))
            .frame
        )
        if feature_values.rows == 0:
            raise NoTrainingDataError(
                "There are no usable flights to fit the features on."
            )
        statistics = (
            feature_values.frame.groupBy("feature")
            .agg(_imputation_value(), _weighted_stddev())
            .collect()
        )
        return cls(
            dictionary=feature_values.where(_is_index_feature()).select(
                "feature", "code", "idx", "mean_delay"
            ),
            fallbacks={feature: fallback for feature, fallback, _ in statistics},
            deviations={feature: stddev for feature, _, stddev in statistics},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add :data:`FEATURES`, :data:`SCALED_FEATURES` and the assembled :data:`VECTOR_COLUMN` to model inputs."""
        for feature, column in INDEX_COLUMNS.items():
            aliases = {"code": column, "idx": feature} | (
                {"mean_delay": ORIGIN_MEAN} if column == "origin" else {}
            )
            lookup = self.dictionary.where(F.col("feature") == feature)
            df = join_lookup(
                df,
                lookup.select(*(F.col(old).alias(new) for old, new in aliases.items())),
                [column],
            )
        imputed = {
            feature: F.coalesce(feature, F.lit(self.fallbacks[feature]))
            for feature in FEATURES
        }
        scaled = {
            name: self._scaled(feature)
            for feature, name in zip(FEATURES, SCALED_FEATURES)
        }
        assembler = VectorAssembler(
            inputCols=list(SCALED_FEATURES), outputCol=VECTOR_COLUMN
        )
        return assembler.transform(df.withColumns(imputed).withColumns(scaled))

    def save(self, location: str) -> None:
        """Save the pipeline under ``location``, overwriting any previous version."""
        published = publish_table(self.dictionary.frame, location, _FOLDER)
        statistics = {"fallbacks": self.fallbacks, "deviations": self.deviations}
        Folder(published.sparkSession, f"{location}/{_FOLDER}").write_json(
            _STATISTICS_FILE, statistics
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FeatureSteps:
        """Load a saved pipeline. It remains usable if the saved files are later overwritten."""
        folder = Folder(spark, f"{location}/{_FOLDER}")
        statistics = folder.read_json(_STATISTICS_FILE)
        return cls(
            materialize(spark.read.schema(_DICTIONARY_SCHEMA).parquet(folder.location)),
            **statistics,
        )

    def _scaled(self, feature: str) -> Column:
        stddev = self.deviations[feature]
        return F.col(feature) / stddev if stddev else F.lit(0.0)


def category_indexes(flights: DataFrame) -> DataFrame:
    """Index origins, destinations and carriers from 0 by descending frequency, breaking ties by code."""
    routes = (
        filter_complete_routes(flights).groupBy(*ROUTE_CODES).agg(*example_aggregates())
    )
    codes = _rank_feature_values(routes, INDEX_COLUMNS).frame.replace(
        INDEX_COLUMNS, subset="feature"
    )
    return codes.select(
        "feature", "code", F.col(WEIGHT).alias("frequency"), F.col("idx").cast("int")
    )


def _rank_feature_values(
    agg_examples: DataFrame, features: Iterable[str]
) -> OrderedGroups:
    """Return one row per feature and ``code`` or ``number``, with totals, rank ``idx`` and cumulative ``rows_before``.

    Codes are ranked by descending frequency and numeric values in ascending order.
    """
    unpivot_expr = F.inline(F.array(*map(_feature_value_struct, features)))
    totals = (
        agg_examples.select(unpivot_expr, WEIGHT, MINUTES)
        .groupBy("feature", "code", "number")
        .agg(*sum_columns(WEIGHT, MINUTES))
    )
    ranked = in_order(totals, ["feature"], ["number", F.desc(WEIGHT), "code"])
    return ranked.with_preceding(idx=row_count(), rows_before=sum_of(WEIGHT))


def _feature_value_struct(feature: str) -> Column:
    code, number = (
        (_ENCODED_FEATURE_SOURCES[feature], "NULL")
        if feature in _ENCODED_FEATURE_SOURCES
        else ("NULL", feature)
    )
    return F.expr(
        f"struct('{feature}' AS feature, string({code}) AS code, double({number}) AS number)"
    )


def _imputation_value() -> Column:
    """Return an aggregate expression for the value imputed when a feature's input is null or unseen."""
    return (
        F.when(_is_index_feature(), F.count("*"))
        .when(_is_numeric_feature(), quantile("value", MEDIAN))
        .otherwise(weighted_mean("value", WEIGHT))
    )


def _weighted_stddev() -> Column:
    """Return an aggregate expression for a feature's sample standard deviation, weighted by flight count."""
    mean = F.col("group_sum") / F.col("group_rows")
    sum_of_squares = F.sum(F.col(WEIGHT) * (F.col("value") - mean) ** 2)
    return F.when(
        has_multiple_values("value"), F.sqrt(sum_of_squares / (F.sum(WEIGHT) - 1))
    ).otherwise(0.0)


def _is_index_feature() -> Column:
    return F.col("feature").isin(*INDEX_COLUMNS)


def _is_numeric_feature() -> Column:
    return F.col("feature").isin(*NUMERIC_INPUTS)
