"""Feature engineering, backtesting and batch scoring for the length-of-stay model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.modeling.features import build_one_hot_features
from wardlake.plans import stay_prediction
from wardlake.plans.load_steps import DIAGNOSES, FACILITIES, FACT_TABLE
from wardlake.queries.cleaning import raw_discharges
from wardlake.sources.folders import create_scratch_folder
from wardlake.sources.tables import read_tables


def stay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row with its facility attributes and one-hot encoding indices."""
    return build_one_hot_features(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES, DIAGNOSES)
    ).select(
        "id_egreso",
        "dias_estancia",
        "edad_anios",
        "sexo_id",
        "grupo",
        "institucion",
        "camas_sensibles",
        "total_medicos",
        "grupo_pos",
        "sexo_pos",
        "institucion_pos",
        "n_positions",
    )


def stay_regression(
    spark: SparkSession, folder: str, test_start_date_key: int = 20220101
) -> DataFrame:
    """Backtest the model on a time-based split and return test predictions with evaluation metrics."""
    tables = read_tables(spark, folder, FACT_TABLE, FACILITIES, DIAGNOSES)
    return stay_prediction.backtest(
        *tables, _make_model_path(spark), test_start_date_key
    )


def stay_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on all facts, then reload it to predict length of stay for new discharges."""
    facts_df, *dimension_dfs = read_tables(
        spark, folder, FACT_TABLE, FACILITIES, DIAGNOSES
    )
    model_path = _make_model_path(spark)
    stay_prediction.train(facts_df, *dimension_dfs, model_path)
    return stay_prediction.score(
        raw_discharges(spark, folder), *dimension_dfs, model_path
    )


def _make_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/stay"
