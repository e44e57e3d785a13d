"""Bed occupancy over time.

A patient occupies a bed from the admission date (inclusive) to the discharge date (exclusive).
Stays are never exploded into one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import key_date, month_key
from wardlake.operators.facts import join_facility_totals
from wardlake.schema import FACILITY_KEY


def occupancy_trend(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the occupancy rate per state and month as occupied bed-days over available bed-days."""
    month = F.col("month")
    admitted = F.col("admitted")
    discharged = F.col("discharged")
    first_month = F.trunc(admitted, "month")
    last_month = F.trunc(discharged - 1, "month")
    max_month_offset = F.months_between(last_month, first_month).cast("int")
    nights = F.datediff(
        F.least(discharged, F.add_months(month, 1)), F.greatest(admitted, month)
    )
    by_facility = (
        _overnight_stays(facts)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month", F.add_months(first_month, "offset"))
        .groupBy(FACILITY_KEY, "month")
        .agg(F.sum(nights).alias("bed_days"))
    )
    capacity = facilities.groupBy("entidad_id").agg(
        F.sum(F.greatest("camas_sensibles", F.lit(0))).alias("beds")
    )
    available_bed_days = F.col("beds") * F.dayofmonth(F.last_day(month))
    return (
        join_facility_totals(by_facility, facilities)
        .groupBy("entidad_id", "month")
        .agg(F.sum("bed_days").alias("bed_days"))
        .join(capacity, "entidad_id")
        .select(
            "entidad_id",
            month_key(month).alias("month_id"),
            "bed_days",
            "beds",
            F.try_divide("bed_days", available_bed_days).alias("occupancy"),
        )
    )


def census_periods(facts: DataFrame) -> DataFrame:
    """Return each facility's inpatient count as intervals: ``census`` is constant for ``days`` from ``day``.

    Admissions and discharges are first aggregated to a net daily change, so the running sum covers at
    most one row per calendar day, regardless of facility volume.
    """
    census_deltas = F.stack(
        F.lit(2), F.col("admitted"), F.lit(1), F.col("discharged"), F.lit(-1)
    )
    facility_window = Window.partitionBy(FACILITY_KEY).orderBy("day")
    return (
        _overnight_stays(facts)
        .select(FACILITY_KEY, census_deltas.alias("day", "change"))
        .groupBy(FACILITY_KEY, "day")
        .agg(F.sum("change").alias("change"))
        .select(
            FACILITY_KEY,
            "day",
            F.sum("change").over(facility_window).alias("census"),
            F.datediff(F.lead("day").over(facility_window), "day").alias("days"),
        )
        .filter(F.col("census") > 0)
    )


def peak_census(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each facility's peak inpatient count and number of days over capacity."""
    beds = F.col("camas_sensibles")
    days_over_capacity = (F.col("census") > beds).cast("int") * F.col("days")
    return (
        join_facility_totals(census_periods(facts), facilities, "left")
        .groupBy(FACILITY_KEY)
        .agg(
            F.max("census").alias("peak_census"),
            F.min(F.struct(-F.col("census"), "day"))["day"].alias("peak_date"),
            F.sum("days").alias("days_occupied"),
            F.max(beds).alias("beds"),
            F.sum(days_over_capacity).alias("days_over_capacity"),
        )
    )


def _overnight_stays(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("fecha_ingreso_id") < F.col("fecha_egreso_id"))
        .select(
            FACILITY_KEY,
            key_date(F.col("fecha_ingreso_id")).alias("admitted"),
            key_date(F.col("fecha_egreso_id")).alias("discharged"),
        )
        .dropna(subset=["admitted", "discharged"])
    )
