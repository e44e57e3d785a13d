"""KPI, chart data and report queries over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import charts, facts, kpis, occupancy, profiling, workload
from wardlake.plans.ingest import RAW_TABLES
from wardlake.plans.load_steps import DIAGNOSES, FACILITIES, FACT_TABLE, GEOGRAPHY
from wardlake.plans.report import write_report
from wardlake.plans.sql import run_sql
from wardlake.schema import MEASURES
from wardlake.sources.folders import create_scratch_folder
from wardlake.sources.tables import read_table, read_tables, read_tables_by_name

STORED_TABLES = (FACT_TABLE, FACILITIES, DIAGNOSES, GEOGRAPHY)

# Pre-aggregate before each join to avoid skew from high-volume facilities or municipalities.
DISCHARGES_PER_MUNICIPALITY = """
WITH per_facility AS (
    SELECT clues_establecimiento_id AS clues_id, count(*) AS n, sum(horas_estancia) AS horas
    FROM fact_egresos
    WHERE fecha_egreso_id BETWEEN :desde AND :hasta
    GROUP BY clues_establecimiento_id
), per_municipality AS (
    SELECT entidad_id, municipio_id, sum(n) AS n, sum(horas) AS horas
    FROM per_facility JOIN dim_clues USING (clues_id)
    GROUP BY entidad_id, municipio_id
)
SELECT entidad_id, municipio_id, nombre_municipio,
       coalesce(n, 0) AS n_egresos, coalesce(horas, 0) AS total_horas
FROM dim_geografia LEFT JOIN per_municipality USING (entidad_id, municipio_id)
"""


def kpi_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall KPIs for length of stay, age and complications."""
    return kpis.overall_kpis(read_table(spark, folder, FACT_TABLE))


def alos_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Return discharge count, average length of stay, mean age and complication rate per institution."""
    return kpis.alos_by_institution(*read_tables(spark, folder, FACT_TABLE, FACILITIES))


def alos_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return discharge count and average length of stay per principal diagnosis."""
    return kpis.alos_by_diagnosis(read_table(spark, folder, FACT_TABLE))


def alos_by_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Return discharge count and average length of stay per ICD-10 chapter."""
    return kpis.alos_by_chapter(read_table(spark, folder, FACT_TABLE))


def case_mix_adjusted_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the case-mix-adjusted length of stay per facility."""
    return kpis.case_mix_adjusted_stay(read_table(spark, folder, FACT_TABLE))


def dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly measures rolled up at the national, region, state and institution levels."""
    return kpis.dashboard_measures(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES, GEOGRAPHY)
    )


def resource_stay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate facility bed, room and staff counts with average length of stay."""
    return kpis.resource_stay_correlation(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES)
    )


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate 50th, 90th and 95th percentiles of length of stay in hours per facility."""
    return kpis.approx_hour_percentiles(read_table(spark, folder, FACT_TABLE))


def occupancy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return average bed occupancy per state and month."""
    return occupancy.occupancy_trend(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES)
    )


def capacity_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return capacity, discharges and workload per bed, doctor and nurse for each facility and year."""
    return workload.capacity_workload(
        *read_tables(spark, folder, "raw_resources", FACT_TABLE)
    )


def peak_bed_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return each facility's peak daily census and number of days over capacity."""
    return occupancy.peak_census(*read_tables(spark, folder, FACT_TABLE, FACILITIES))


def group_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return discharge counts by sex, diagnosis and institution for bar charts."""
    return charts.group_distributions(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES)
    )


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of patient age with 20 equal-width bins."""
    return charts.age_histogram(read_table(spark, folder, FACT_TABLE))


def stay_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics for length of stay in days, grouped by sex."""
    return charts.stay_box_stats(read_table(spark, folder, FACT_TABLE))


def age_stay_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return scatter plot points of age against length of stay, weighted by discharge count."""
    return charts.age_stay_points(read_table(spark, folder, FACT_TABLE))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics with exact quartiles for age and length of stay in days and hours."""
    return profiling.describe(read_table(spark, folder, FACT_TABLE), MEASURES)


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return discharge facts denormalized with facility, sex and diagnosis attributes and calendar dates."""
    return facts.build_star_view(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES, DIAGNOSES)
    )


def warehouse_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return column and row counts for the warehouse and staging tables."""
    return profiling.inventory(
        read_tables_by_name(spark, folder, [*STORED_TABLES, *RAW_TABLES])
    )


def warehouse_sql(
    spark: SparkSession, folder: str, desde: int = 20210101, hasta: int = 20211231
) -> DataFrame:
    """Aggregate discharges and hours per municipality between two date keys using parameterized SQL."""
    tables = read_tables_by_name(spark, folder, [FACT_TABLE, FACILITIES, GEOGRAPHY])
    return run_sql(
        spark, tables, DISCHARGES_PER_MUNICIPALITY, {"desde": desde, "hasta": hasta}
    )


def warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full exploratory report and return its executive summary."""
    return write_report(
        read_tables_by_name(spark, folder, STORED_TABLES),
        create_scratch_folder(spark, "report"),
    )
