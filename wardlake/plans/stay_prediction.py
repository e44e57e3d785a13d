"""Train, backtest and apply the length-of-stay model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.modeling.features import add_dimension_attributes
from wardlake.modeling.stay_model import (
    LABEL,
    LengthOfStayModel,
    compute_regression_metrics,
)
from wardlake.operators.cleaning import clean_discharges
from wardlake.sources.folders import materialize

log = logging.getLogger(__name__)


def train(
    facts: DataFrame, facilities: DataFrame, diagnoses: DataFrame, model_folder: str
) -> LengthOfStayModel:
    """Train the model on the given facts and save it to a new folder."""
    model = LengthOfStayModel.train(
        add_dimension_attributes(facts, facilities, diagnoses)
    )
    model.save(model_folder)
    return model


def backtest(
    facts: DataFrame,
    facilities: DataFrame,
    diagnoses: DataFrame,
    model_folder: str,
    test_from: int,
) -> DataFrame:
    """Train on discharges before the date key ``test_from`` and predict on the rest.

    Every returned row also includes the ``mae``, ``rmse`` and ``r2`` for the whole test set.
    """
    is_train = F.col("fecha_egreso_id") < test_from
    model = train(facts.filter(is_train), facilities, diagnoses, model_folder)
    scored = model.predict(
        add_dimension_attributes(facts.filter(~is_train), facilities, diagnoses)
    )
    predictions = materialize(
        scored.select("id_egreso", LABEL, "prediction"), "predictions"
    )
    metrics = compute_regression_metrics(predictions).first().asDict()
    log.info("Stay model on discharges from %d: %s", test_from, metrics)
    return predictions.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def score(
    raw_discharges: DataFrame,
    facilities: DataFrame,
    diagnoses: DataFrame,
    model_folder: str,
) -> DataFrame:
    """Use a saved model to predict length of stay for each raw discharge that passes cleaning."""
    model = LengthOfStayModel.load(raw_discharges.sparkSession, model_folder)
    features = add_dimension_attributes(
        clean_discharges(raw_discharges), facilities, diagnoses, "row_id"
    )
    return model.predict(features, "row_id").select("row_id", LABEL, "prediction")
