"""Running totals over the discharge feed.

There is no watermark, because late-arriving rows must still update the totals for their month or
day. State remains small: one row per month and institution, or per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.dates import month_key
from wardlake.operators.cleaning import (
    clean_discharges,
    conform_discharges,
    has_required_fields,
)
from wardlake.operators.facts import add_facility_columns
from wardlake.operators.integrity import discharge_violation_conditions
from wardlake.plans.load_steps import FACILITIES
from wardlake.schema import UNKNOWN
from wardlake.sources.store import TableStore
from wardlake.streaming.feeds import publish_batches

MONTHLY_ALOS_TABLE = "monthly_alos"
DAILY_QUALITY_TABLE = "daily_quality"
LATE_AFTER_DAYS = 60


def track_monthly_alos(
    raw: DataFrame,
    store: TableStore,
    facilities: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Track discharges, average length of stay and complications per discharge month and institution.

    Institutions are looked up in ``facilities``, which defaults to a snapshot of the store's
    facility dimension at query start.
    """
    if facilities is None:
        facilities = store.read(FACILITIES)
    totals_df = (
        add_facility_columns(
            clean_discharges(raw), facilities, ["institucion"], "row_id"
        )
        .fillna({"institucion": UNKNOWN})
        .groupBy(month_key(F.col("fecha_egreso")).alias("month_id"), "institucion")
        .agg(
            F.count("*").alias("n_egresos"),
            F.avg("dias_estancia").alias("alos"),
            F.count_if("esta_complicado").alias("n_complicados"),
        )
    )
    return _publish_running_totals(totals_df, store, MONTHLY_ALOS_TABLE, every)


def track_daily_quality(
    raw: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Count dropped, invalid and late rows per arrival date. Failed checks do not stop the stream."""
    is_complete = F.col("viable")
    violations = discharge_violation_conditions()
    negative_stay_count = F.count_if(is_complete & violations["estancias_negativas"])
    inverted_date_count = F.count_if(is_complete & violations["fechas_invertidas"])
    is_late = F.datediff("received_date", "fecha_egreso") > LATE_AFTER_DAYS
    totals_df = (
        conform_discharges(raw)
        .withColumns(
            {
                "received_date": F.col("received_at").cast("date"),
                "viable": has_required_fields(),
            }
        )
        .groupBy("received_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_complete).alias("n_dropped"),
            negative_stay_count.alias("estancias_negativas"),
            inverted_date_count.alias("fechas_invertidas"),
            F.count_if(is_complete & is_late).alias("n_late"),
            (negative_stay_count + inverted_date_count == 0).alias("passed"),
        )
    )
    return _publish_running_totals(totals_df, store, DAILY_QUALITY_TABLE, every)


def _publish_running_totals(
    totals_df: DataFrame, store: TableStore, table: str, every: str | None
) -> StreamingQuery:
    return publish_batches(
        totals_df,
        store,
        table,
        lambda run, batch_df: run.replace(table, batch_df),
        output_mode="complete",
        every=every,
    )
