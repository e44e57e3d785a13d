"""Backfill the cleaned discharge history from the downloaded extracts for all years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.cleaning import clean_discharges
from wardlake.schema import STAY_KEY
from wardlake.sources import layouts
from wardlake.sources.extracts import read_extracts
from wardlake.sources.files import report_corrupt_files
from wardlake.sources.store import TableStore

HISTORY_TABLE = "discharge_history"


def backfill_history(extracts: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite ``discharge_history``, partitioned by discharge year, and return a per-year summary.

    ``extracts`` is a DataFrame of files in any layout and archive format. Corrupt files are recorded
    in the ``damaged_files`` table and skipped.
    """
    with store.run() as run:
        records = report_corrupt_files(read_extracts(extracts, layouts.DISCHARGES), run)
        history = run.replace(
            HISTORY_TABLE, clean_discharges(records), {"anio": "year(fecha_egreso)"}
        )
    return history.groupBy("anio").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count("*").alias("n_egresos"),
        F.count_distinct(F.struct(*STAY_KEY)).alias("n_stays"),
        F.avg("dias_estancia").alias("alos"),
    )
