"""Repair facility keys and detect duplicates using sender-submitted facility reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import alphanumeric, normalize_facility_key
from wardlake.matching.matcher import Matcher
from wardlake.matching.scoring import NOT_FOUND
from wardlake.matching.specs import describe_facilities
from wardlake.operators.components import cluster_by_shared_keys
from wardlake.operators.joins import lookup_join
from wardlake.schema import FACILITY_KEY
from wardlake.sources.folders import materialize


def repair_keys(
    discharges: DataFrame, facilities: DataFrame, reports: DataFrame, matcher: Matcher
) -> DataFrame:
    """Propose a replacement for each facility key in ``discharges`` missing from ``facilities``.

    Reports with an unknown key are matched against the catalog that ``matcher`` was fitted on.
    The highest-scoring match to a known facility is selected, with ties broken by earliest report.
    """
    known_keys = facilities.select(F.col("clues_id").alias(FACILITY_KEY))
    discharge_counts = discharges.groupBy(FACILITY_KEY).agg(
        F.count("*").alias("n_egresos")
    )
    unknown_keys = materialize(
        discharge_counts.join(known_keys, FACILITY_KEY, "left_anti"), "unknown-keys"
    )

    keyed_reports = reports.withColumn(
        FACILITY_KEY, normalize_facility_key(F.col("clues_id"))
    )
    reports_to_match = lookup_join(
        keyed_reports,
        unknown_keys.select(FACILITY_KEY),
        [FACILITY_KEY],
        "row_id",
        "inner",
    )
    matches = matcher.match(reports_to_match, near_misses=False).select(
        normalize_facility_key(F.col("clave_entrada")).alias(FACILITY_KEY),
        F.when(
            F.col("estatus") != NOT_FOUND, normalize_facility_key(F.col("clave_match"))
        ).alias("clues_id"),
        F.col("row_id").alias("report_row_id"),
        "puntaje_similitud",
    )
    facility_lookup = facilities.select(
        "clues_id", F.col("clues_id").alias("repaired_clues_id")
    )
    repair_columns = ("report_row_id", "repaired_clues_id", "puntaje_similitud")
    valid_candidate = F.when(
        F.isnotnull("repaired_clues_id"),
        F.struct(-F.col("puntaje_similitud"), *repair_columns),
    )
    proposals = (
        lookup_join(matches, facility_lookup, ["clues_id"], "report_row_id")
        .groupBy(FACILITY_KEY)
        .agg(F.count("*").alias("n_reports"), F.min(valid_candidate).alias("best"))
    )
    return unknown_keys.join(proposals, FACILITY_KEY, "left").select(
        FACILITY_KEY,
        "n_egresos",
        F.coalesce("n_reports", F.lit(0)).alias("n_reports"),
        *(f"best.{name}" for name in repair_columns),
    )


def cluster_duplicates(reports: DataFrame) -> DataFrame:
    """Cluster reports linked transitively by a shared key or a shared name within a match group."""
    name = F.col("name")
    keys = describe_facilities(reports).select(
        "row_id",
        F.nullif(alphanumeric(F.col("clues_id")), F.lit("")).alias("key"),
        F.when(name != "", F.concat_ws("|", name, "match_group")).alias("name"),
    )
    return cluster_by_shared_keys(keys, ["key", "name"], "row_id")
