import pytest
from pyspark.sql import functions as F

from tests.deliveries import (
    GENERAL,
    SAMPLE_FACILITIES,
    SAMPLE_DISCHARGES,
    discharges,
    facilities,
)
from tests.support import physical_plan, collect_sorted_rows
from wardlake.operators import cleaning
from wardlake.plans.clean import run_cleaning
from wardlake.queries.cleaning import normalize_age_units
from wardlake.sources.tables import read_table


def test_rows_without_facility_key_or_discharge_date_are_dropped(spark):
    raw_df = discharges(
        spark, *SAMPLE_DISCHARGES, {"fecha_egreso": "99/99/9999"}, {"clues": None}
    )
    result = collect_sorted_rows(
        cleaning.clean_discharges(raw_df),
        "row_id",
        "fecha_ingreso_id",
        "esta_complicado",
    )
    assert result == [(1, 20231225, False), (2, 20231225, True), (4, 0, False)]


def test_unknown_values_are_replaced_with_defaults(spark):
    raw_df = discharges(
        spark, {"edad": " 999", "dias_estancia": "NE", "sexo": "x", "procedencia": "99"}
    )
    columns = "edad_anios", "dias_estancia", "sexo_id", "procedencia_id"
    assert collect_sorted_rows(cleaning.clean_discharges(raw_df), *columns) == [
        (0, 0, 9, 99)
    ]
    assert collect_sorted_rows(
        cleaning.clean_discharges(raw_df, unknown_measure=None), *columns
    ) == [(None, None, 9, 99)]


def test_optional_columns_may_be_missing_and_extra_columns_pass_through(spark):
    raw_df = discharges(spark, {"dias_estancia": "15"}).withColumn(
        "nota.1", F.lit(" señal ")
    )
    result_df = cleaning.clean_discharges(
        raw_df.drop("complicacion", "edad", "horas_estancia", "sexo")
    )
    columns = "esta_complicado", "edad_anios", "horas_estancia", "sexo_id", "`nota.1`"
    assert collect_sorted_rows(result_df, *columns) == [(True, 0, 0, 9, "SENAL")]


def test_missing_required_column_raises_with_column_name(spark):
    with pytest.raises(ValueError, match="fecha_egreso"):
        cleaning.clean_discharges(discharges(spark, {}).drop("fecha_egreso"))


def test_mask_sentinels_is_idempotent(spark):
    raw_df = discharges(
        spark, *({"edad": age} for age in [" 99", "NE", "ne", "009", " ", "45", None])
    )
    masked_df = cleaning.mask_sentinels(raw_df, ["edad", "absent"])
    assert [row.edad for row in masked_df.collect()] == [
        None,
        None,
        "ne",
        "009",
        "",
        "45",
        None,
    ]
    assert collect_sorted_rows(
        cleaning.mask_sentinels(masked_df, ["edad"])
    ) == collect_sorted_rows(masked_df)


def test_differently_formatted_stays_are_deduplicated(spark):
    duplicate = {
        "clues": f" {GENERAL.lower()}",
        "fecha_ingreso": "25/12/2023",
        "dias_estancia": "6",
    }
    raw_df = discharges(spark, {"row_id": 9}, duplicate, {"edad": "46"})
    stays = cleaning.dedup_discharges(cleaning.clean_discharges(raw_df))
    assert collect_sorted_rows(stays, "row_id", "dias_estancia", "n_copies") == [
        (2, 6, 2),
        (3, 5, 1),
    ]


def test_normalize_ages_converts_units_to_years(spark):
    cases = {
        "45": ("years", 45.0, 45),
        "2 años": ("years", 2.0, 2),
        "1,5": ("years", 1.5, 1),
        "3 meses": ("months", 0.25, 0),
        "30M": ("months", 2.5, 2),
        "730 días": ("days", 2.0, 2),
        "4380 hrs.": ("hours", 0.5, 0),
        **dict.fromkeys(
            ["999", "NE", "-1", "3 lunas", "meses", "1,200", "", None],
            (None, None, None),
        ),
    }
    ages = cleaning.normalize_ages(discharges(spark, *({"edad": age} for age in cases)))
    result = ages.select("edad", "unidad_edad", "edad_decimal", "edad_anios").collect()
    assert {row[0]: row[1:] for row in result} == cases


def test_ages_without_unit_fall_back_to_unit_column(spark):
    raw_df = discharges(spark, {"edad": "18"}, {"edad": "18 años"}).withColumn(
        "unit", F.lit("months")
    )
    assert collect_sorted_rows(
        cleaning.normalize_ages(raw_df, F.col("unit")), "edad_anios"
    ) == [(1,), (18,)]


def test_integer_sample_ages_are_unchanged(spark, sample_folder):
    ages = normalize_age_units(spark, sample_folder).collect()
    assert len(ages) == read_table(spark, sample_folder, "raw_discharges").count()
    integer_age_rows = [
        row for row in ages if (row.edad or "").isdigit() and int(row.edad) <= 120
    ]
    assert integer_age_rows and all(
        row.edad_anios == int(row.edad) for row in integer_age_rows
    )


def test_cleaning_plan_has_no_python_udfs_or_shuffles(spark, sample_folder):
    plan = physical_plan(
        cleaning.clean_discharges(read_table(spark, sample_folder, "raw_discharges"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_cleaning_rerun_overwrites_both_tables(spark, store):
    first_summary = run_cleaning(
        discharges(spark, *SAMPLE_DISCHARGES),
        facilities(spark, *SAMPLE_FACILITIES),
        store,
    )
    assert collect_sorted_rows(first_summary) == [(3, 1, 5.0, 2, 0, 0, 0, True)]

    second_summary = run_cleaning(
        discharges(spark, {"dias_estancia": "-1"}), facilities(spark, {}), store
    )
    assert collect_sorted_rows(second_summary) == [(1, 0, -1.0, 1, 0, 1, 0, False)]
    assert [df.count() for df in store.tables().values()] == [1, 1]
