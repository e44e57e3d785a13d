import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.deliveries import discharges
from tests.support import collect_sorted_rows
from wardlake.modeling.stay_model import INPUT_COLUMNS, LengthOfStayModel
from wardlake.plans import stay_prediction
from wardlake.queries import cleaning, modeling
from wardlake.sources.tables import read_table, read_tables

TEST_SPLIT_FILTER = "fecha_egreso_id >= 20220101"


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def mean_stay(facts_df):
    return facts_df.agg(F.avg("dias_estancia")).first()[0]


def test_model_outperforms_mean_baseline_on_test_split(spark, sample_folder):
    facts_df = read_table(spark, sample_folder, "fact_egresos")
    result_pdf = modeling.stay_regression(spark, sample_folder).toPandas()
    actual = result_pdf.dias_estancia
    predicted = result_pdf.prediction

    assert (
        len(result_pdf) == facts_df.filter(TEST_SPLIT_FILTER).count()
        and (predicted >= 0).all()
    )
    assert rmse(predicted, actual) < 0.9 * rmse(
        mean_stay(facts_df.filter(f"NOT {TEST_SPLIT_FILTER}")), actual
    )
    model_rmse = rmse(predicted, actual)
    expected_metrics = [
        np.abs(predicted - actual).mean(),
        model_rmse,
        1 - model_rmse**2 / actual.var(ddof=0),
    ]
    assert result_pdf[["mae", "rmse", "r2"]].drop_duplicates().values.tolist() == [
        pytest.approx(expected_metrics)
    ]


def test_reloaded_model_outperforms_mean_baseline_on_new_data(spark, sample_folder):
    clean_pdf = (
        cleaning.clean_discharges(spark, sample_folder)
        .select("row_id", "edad_anios")
        .toPandas()
    )
    scored_pdf = modeling.stay_scoring(spark, sample_folder).toPandas()
    assert (
        sorted(scored_pdf.row_id) == sorted(clean_pdf.row_id)
        and np.isfinite(scored_pdf.prediction).all()
    )

    valid_pdf = scored_pdf.merge(clean_pdf).query(
        "0 <= dias_estancia <= 365 and 0 <= edad_anios <= 120"
    )
    baseline = mean_stay(read_table(spark, sample_folder, "fact_egresos"))
    actual = valid_pdf.dias_estancia
    assert rmse(valid_pdf.prediction, actual) < 0.95 * rmse(baseline, actual)


def test_rare_diagnosis_affects_prediction_despite_high_cardinality(spark):
    is_rare = F.col("id_egreso") < 5
    code = F.when(is_rare, "RARE").otherwise(F.hex(F.col("id_egreso") % 1999))
    days = F.when(is_rare, 40).otherwise(
        F.col("id_egreso") % 1999 % 3 + F.pmod(F.hash("id_egreso"), 4)
    )
    constant_features_df = (
        spark.range(30_000)
        .toDF("id_egreso")
        .withColumns(dict.fromkeys(INPUT_COLUMNS, F.lit(1)))
    )
    stays_df = constant_features_df.withColumns(
        {"diagnostico_principal_cie10": code, "dias_estancia": days}
    )
    max_predictions_df = (
        LengthOfStayModel.train(stays_df)
        .predict(stays_df)
        .groupBy(is_rare)
        .max("prediction")
    )
    (_, common_max), (_, rare_max) = collect_sorted_rows(max_predictions_df)
    assert rare_max > common_max + 3


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_folder, tmp_path):
    facts_df, *dimensions = read_tables(
        spark, awkward_folder, "fact_egresos", "dim_clues", "dim_cie10"
    )
    altered_df = facts_df.withColumn(
        "dias_estancia", F.expr(f"if({TEST_SPLIT_FILTER}, 3, dias_estancia)")
    )
    original_rows = collect_sorted_rows(
        stay_prediction.backtest(facts_df, *dimensions, str(tmp_path / "a"), 20220101)
    )
    altered_rows = collect_sorted_rows(
        stay_prediction.backtest(altered_df, *dimensions, str(tmp_path / "b"), 20220101)
    )
    assert original_rows and [row[2] for row in altered_rows] == pytest.approx(
        [row[2] for row in original_rows]
    )
    assert {row[5] for row in altered_rows} == {None}

    outlier = {
        "clues": "NOWHERE",
        "diagnostico": None,
        "edad": "2000000000",
        "sexo": "77",
    }
    raw_df = discharges(spark, outlier, outlier)
    scored_rows = collect_sorted_rows(
        stay_prediction.score(raw_df, *dimensions, str(tmp_path / "a"))
    )
    assert scored_rows[0][2] == scored_rows[1][2] and 0 <= scored_rows[0][2] < 400


@pytest.mark.parametrize(
    ("history", "expected"),
    [("false", 0.0), ("dias_estancia = 0", 0.0), ("dias_estancia = 3", 3.0)],
)
def test_model_handles_empty_training_set_or_constant_label(
    spark, awkward_folder, tmp_path, history, expected
):
    facts_df, *dimensions = read_tables(
        spark, awkward_folder, "fact_egresos", "dim_clues", "dim_cie10"
    )
    facts_df = facts_df.filter(f"{history} OR {TEST_SPLIT_FILTER}")
    result_df = stay_prediction.backtest(
        facts_df, *dimensions, str(tmp_path / "model"), 20220101
    )
    assert set(collect_sorted_rows(result_df, "prediction")) == {(expected,)}
