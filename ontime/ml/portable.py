"""Export a delay model as a ``PipelineModel`` of built-in Spark stages that runs without this library."""

import json
from collections.abc import Iterable

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler

from ontime.errors import ModelSaveError
from ontime.ml.examples import NUMERIC_INPUTS, ORIGIN_MEAN, HourSource
from ontime.ml.features import FEATURES, INDEX_COLUMNS, SCALED_FEATURES, VECTOR_COLUMN
from ontime.ml.forest import Forest
from ontime.ml.learners import DECISION_THRESHOLD
from ontime.ml.models import DelayModel
from ontime.operators.joins import fits_broadcast
from ontime.settings import MAX_BROADCAST_BYTES

_HOUR_EXPRESSIONS = {
    HourSource.SCHEDULE: "floor(crs_dep_time / 100)",
    HourSource.DATE: "hour(fl_date)",
}

# With many more nodes, the generated code would exceed the JVM's 64 KB method size limit.
_MAX_SPELT_OUT_NODES = 700


def to_pipeline_model(model: DelayModel) -> PipelineModel:
    """Convert the model to a self-contained pipeline with its feature stages and category mappings embedded.

    The pipeline takes raw flights and adds ``features``, ``rawPrediction``, ``probability`` and
    ``prediction``, matching Spark's classifiers.
    """
    predictor = model.predictor
    scoring_stages = (
        _forest_stages(predictor) if isinstance(predictor, Forest) else [predictor]
    )
    return PipelineModel(
        [
            *_feature_stages(model),
            *scoring_stages,
            _drop_columns([*INDEX_COLUMNS, *SCALED_FEATURES]),
        ]
    )


def _feature_stages(model: DelayModel) -> list[Transformer]:
    pipeline = model.features
    if not fits_broadcast(pipeline.dictionary):
        raise ModelSaveError(
            f"A self-contained model goes to every task, and its codes exceed {MAX_BROADCAST_BYTES}."
        )
    entries = sorted(pipeline.dictionary.frame.collect(), key=lambda entry: entry.idx)
    codes = [
        [entry.code for entry in entries if entry.feature == feature]
        for feature in INDEX_COLUMNS
    ]
    origin_means = [
        entry.mean_delay for entry in entries if entry.feature == "origin_idx"
    ]

    exprs = {feature: feature for feature in INDEX_COLUMNS}
    exprs |= dict(
        zip(
            NUMERIC_INPUTS,
            ("distance", _HOUR_EXPRESSIONS[model.hour_source], "month(fl_date)"),
        )
    )
    exprs[ORIGIN_MEAN] = (
        f"get({_constant_array(origin_means, 'double')}, int(origin_idx))"
    )

    def scale_feature(feature: str) -> str:
        imputed = f"coalesce({exprs[feature]}, {pipeline.fallbacks[feature]!r}D)"
        stddev = pipeline.deviations[feature]
        return f"{imputed} / {stddev!r}D" if stddev else "0D"

    return [
        *(
            StringIndexerModel.from_labels(
                labels, column, feature, handleInvalid="keep"
            )
            for labels, (feature, column) in zip(codes, INDEX_COLUMNS.items())
        ),
        _with_columns(
            {
                name: scale_feature(feature)
                for feature, name in zip(FEATURES, SCALED_FEATURES)
            }
        ),
        VectorAssembler(inputCols=list(SCALED_FEATURES), outputCol=VECTOR_COLUMN),
    ]


def _forest_stages(forest: Forest) -> list[Transformer]:
    num_trees = forest.setting.num_trees
    votes_sql = (
        _case_when_votes_sql(forest)
        if forest.feature.size <= _MAX_SPELT_OUT_NODES
        else _array_lookup_votes_sql(forest)
    )
    derived_columns = {
        "on_time_votes": f"{num_trees} - delay_votes",
        "on_time_chance": f"1 - delay_votes / {num_trees}",
        "delay_chance": f"delay_votes / {num_trees}",
    }
    return [
        _with_columns({"delay_votes": votes_sql}),
        _with_columns(
            derived_columns
            | {
                "prediction": f"double(delay_votes / {num_trees} > {DECISION_THRESHOLD})"
            }
        ),
        VectorAssembler(
            inputCols=["on_time_votes", "delay_votes"], outputCol="rawPrediction"
        ),
        VectorAssembler(
            inputCols=["on_time_chance", "delay_chance"], outputCol="probability"
        ),
        _drop_columns(["delay_votes", *derived_columns]),
    ]


def _case_when_votes_sql(forest: Forest) -> str:
    """Build SQL that sums the tree votes using nested conditionals, which support Spark codegen."""

    def node_to_sql(tree: int, node: int) -> str:
        if node >= forest.feature.shape[1]:
            return f"{float(forest.share[tree, node])!r}D"
        left = node_to_sql(tree, 2 * node)
        right = node_to_sql(tree, 2 * node + 1)
        goes_right = f"{forest.inputs[forest.feature[tree, node]]} > {float(forest.threshold[tree, node])!r}D"
        return left if left == right else f"IF({goes_right}, {right}, {left})"

    return " + ".join(node_to_sql(tree, 1) for tree in range(forest.setting.num_trees))


def _array_lookup_votes_sql(forest: Forest) -> str:
    """Build SQL that sums the tree votes using array lookups. It is interpreted and slower, but has no size limit."""
    num_trees = forest.setting.num_trees
    depth = forest.setting.max_depth
    features = _constant_array(forest.feature.tolist(), "array<int>")
    thresholds, rates = (
        _constant_array(arr.tolist(), "array<double>")
        for arr in (forest.threshold, forest.share)
    )
    goes_right = f"array({', '.join(forest.inputs)})[{features}[tree][node]] > {thresholds}[tree][node]"
    leaf = f"aggregate(sequence(1, {depth}), 1, (node, step) -> 2 * node + int({goes_right}))"
    return f"aggregate(sequence(0, {num_trees - 1}), 0D, (total, tree) -> total + {rates}[tree][{leaf}])"


def _with_columns(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _drop_columns(columns: Iterable[str]) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(columns)}) FROM __THIS__"
    )


def _constant_array(values: list, element_type: str) -> str:
    """Build a SQL array from a JSON literal, which parses as one token and is constant-folded by the optimizer."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"
