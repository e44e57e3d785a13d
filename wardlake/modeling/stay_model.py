"""Ridge regression model that predicts length of stay from patient, diagnosis and facility features.

Categorical features use smoothed target encoding for every level, however rare. The encodings are stored
in a lookup table and joined to the input, so cardinality is unbounded. The regression therefore has a small,
fixed number of features and is solved from sums that Spark aggregates in a single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import alphanumeric
from wardlake.operators.constraints import MAX_AGE
from wardlake.operators.joins import LookupTable
from wardlake.schema import DIAGNOSIS_KEY
from wardlake.sources.folders import materialize, release_materialized
from wardlake.sources.store import TableStore
from wardlake.sources.tables import create_literal_table

log = logging.getLogger(__name__)

LABEL = "dias_estancia"

_CATEGORICAL_COLUMNS = (
    DIAGNOSIS_KEY,
    "grupo",
    "sexo_id",
    "procedencia_id",
    "tipo_ingreso_id",
    "institucion",
    "tipologia",
)
# The model's only inputs. Dates, hours, costs, complications and outcomes are excluded.
INPUT_COLUMNS = (
    *_CATEGORICAL_COLUMNS,
    "edad_anios",
    "camas_sensibles",
    "total_medicos",
)

# Pseudo-count: each level's encoding is shrunk as if it had this many extra rows with zero residual.
_SMOOTHING_WEIGHT = 20
_RIDGE_PENALTY = 20.0


@dataclass(frozen=True)
class LengthOfStayModel:
    """Length-of-stay model for the output of :func:`wardlake.modeling.features.add_dimension_attributes`.

    ``levels`` holds each categorical level's row count (``n``) and sum of residuals from the global mean (``excess``).
    """

    levels: DataFrame
    coefficients: Mapping[str, float]

    @classmethod
    def train(
        cls, train_df: DataFrame, row_key: str = "id_egreso"
    ) -> LengthOfStayModel:
        """Fit a model that predicts ``dias_estancia`` from ``INPUT_COLUMNS``."""
        stays = materialize(
            train_df.select(F.hash(row_key).alias(row_key), *INPUT_COLUMNS, LABEL),
            "stays",
        )
        mean = stays.agg(F.avg(LABEL)).first()[0]
        if mean is None:
            log.warning(
                "There are no stays to learn from; the model will predict 0 days"
            )
            mean = 0.0
        residual = F.col(LABEL) - mean
        by_level = stays.withColumn(
            "level", F.explode(F.array(*map(_level_key, _CATEGORICAL_COLUMNS)))
        ).groupBy("level")
        levels = materialize(
            by_level.agg(F.count("*").alias("n"), F.sum(residual).alias("excess")),
            "levels",
        )

        coefficients = _fit_ridge(
            _join_level_stats(stays, levels, row_key),
            _regression_features(own_excess=residual),
            residual,
        )
        release_materialized(stays)
        return cls(
            levels, coefficients | {"intercept": coefficients["intercept"] + mean}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LengthOfStayModel:
        """Load a model written by :meth:`save`."""
        saved = TableStore(spark, path).begin()
        return cls(saved.read("levels"), dict(saved.read("coefficients").collect()))

    def save(self, path: str) -> None:
        """Write the encodings and coefficients as two tables in a table store."""
        spark = self.levels.sparkSession
        coefficients = create_literal_table(
            spark, self.coefficients.items(), "input string, coefficient double"
        )
        TableStore(spark, path).replace_all(
            {"levels": self.levels, "coefficients": coefficients}
        )

    def predict(self, df: DataFrame, row_key: str = "id_egreso") -> DataFrame:
        """Add a finite, non-negative ``prediction`` in days. Unseen levels are encoded as the global mean."""
        days = sum(
            feature * self.coefficients[name]
            for name, feature in _regression_features().items()
        )
        prediction = F.greatest(days, F.lit(0.0)).alias("prediction")
        return _join_level_stats(df, self.levels, row_key).select(
            *df.columns, prediction
        )


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with ``mae``, ``rmse`` and ``r2``. ``r2`` is null if the label is constant."""
    error = F.col("prediction") - F.col(LABEL)
    mse = F.avg(error * error)
    return predictions.agg(
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop(LABEL))).alias("r2"),
    )


def _level_key(category: str) -> Column:
    value = (
        alphanumeric(F.col(category)) if category == DIAGNOSIS_KEY else F.col(category)
    )
    return F.concat_ws("=", F.lit(category), value)


def _join_level_stats(df: DataFrame, levels: DataFrame, row_key: str) -> DataFrame:
    lookup = LookupTable(levels.toDF("_level", "_n", "_excess"))
    for category in _CATEGORICAL_COLUMNS:
        joined_df = lookup.join(
            df.withColumn("_level", _level_key(category)),
            ["_level"],
            row_key,
            costly=True,
        )
        df = joined_df.withColumnsRenamed(
            {name: f"{name}_{category}" for name in ("_n", "_excess")}
        )
    return df


def _regression_features(own_excess: Column | None = None) -> dict[str, Column]:
    """Build the feature expressions. In training, pass the row's residual for leave-one-out encoding."""

    def target_encode(category: str) -> Column:
        residual_sum = F.col(f"_excess_{category}")
        n = F.col(f"_n_{category}")
        if own_excess is not None:
            residual_sum, n = residual_sum - own_excess, n - 1
        return F.coalesce(residual_sum / (n + _SMOOTHING_WEIGHT), F.lit(0.0))

    zero = F.lit(0)
    return {
        "intercept": F.lit(1.0),
        "age": F.least(F.greatest("edad_anios", zero), F.lit(MAX_AGE)).cast("double"),
        "log_beds": F.log1p(F.greatest("camas_sensibles", zero)),
        "log_doctors": F.log1p(F.greatest("total_medicos", zero)),
        **{category: target_encode(category) for category in _CATEGORICAL_COLUMNS},
    }


def _fit_ridge(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> dict[str, float]:
    """Solve the normal equations, shrinking numeric coefficients toward 0 and target-encoded ones toward 1."""
    names = [*features, "target"]
    products = (f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2))
    sums = (
        df.select(*features.values(), target).toDF(*names).selectExpr(*products).first()
    )
    upper = np.zeros((len(names), len(names)))
    upper[np.triu_indices(len(names))] = [total or 0.0 for total in sums]
    gram = upper + np.triu(upper, 1).T
    prior = np.isin(list(features), _CATEGORICAL_COLUMNS)
    solution = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
        gram[-1, :-1] + _RIDGE_PENALTY * prior,
    )
    return dict(zip(features, solution.tolist()))
