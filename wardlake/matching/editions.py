"""Map diagnosis codes across annual editions of the official catalog."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import decode
from wardlake.functions.text import alphanumeric
from wardlake.matching.matcher import Matcher
from wardlake.matching.scoring import EXACT, NOT_FOUND, REPORT_COLUMNS
from wardlake.matching.specs import DIAGNOSIS_SPEC
from wardlake.operators.joins import first_per_key, lookup_join
from wardlake.schema import DIAGNOSIS_KEY
from wardlake.sources.folders import materialize


def list_editions(catalog: DataFrame) -> list[int]:
    """Return the catalog's edition years in ascending order."""
    return sorted(catalog.agg(F.collect_set("edition")).first()[0])


def match_editions(
    catalog: DataFrame, editions: list[int] | None = None, *, near_misses: bool = True
) -> DataFrame:
    """Match each edition's entries against the previous edition in a single pass.

    ``editions`` restricts matching to the given editions, which must be in ascending order.
    """
    if editions is None:
        editions = list_editions(catalog)
    previous_editions = {new: old for old, new in pairwise(editions)}
    master_edition = (
        decode(F.col("edition"), previous_editions)
        if previous_editions
        else F.lit(None).cast("int")
    )
    entries = catalog.filter(F.col("edition").isin(*previous_editions)).withColumn(
        "master_edition", master_edition
    )
    master_entries = catalog.filter(F.col("edition").isin(*previous_editions.values()))
    matches = (
        Matcher(DIAGNOSIS_SPEC)
        .fit(master_entries, scope_column="edition")
        .match(entries, scope_column="master_edition", near_misses=near_misses)
    )
    return entries.join(matches, "row_id").select(
        "row_id",
        "edition",
        "master_edition",
        F.col("master_id").alias("match_row_id"),
        *REPORT_COLUMNS,
    )


def recode_facts(facts: DataFrame, catalog: DataFrame, edition: int) -> DataFrame:
    """Map each fact's diagnosis code to its equivalent in ``edition``, or null if unmatched.

    If several new entries match one old code, prefer an exact match, then the highest score.
    """
    editions = [year for year in list_editions(catalog) if year < edition][-1:] + [
        edition
    ]
    candidates = (
        match_editions(catalog, editions, near_misses=False)
        .withColumn("code", alphanumeric(F.col("clave_match")))
        .filter((F.col("code") != "") & F.col("clave_entrada").isNotNull())
    )
    order_by = [F.col("estatus") != EXACT, F.desc("puntaje_similitud"), "row_id"]
    code_mapping = first_per_key(candidates, ["code"], order_by).select(
        "code", F.col("clave_entrada").alias("new_code"), "estatus"
    )
    keyed_facts = facts.select(
        "id_egreso", DIAGNOSIS_KEY, alphanumeric(F.col(DIAGNOSIS_KEY)).alias("code")
    )
    return lookup_join(keyed_facts, code_mapping, ["code"], "id_egreso").select(
        "id_egreso",
        F.col(DIAGNOSIS_KEY).alias("old_code"),
        "new_code",
        F.coalesce("estatus", F.lit(NOT_FOUND)).alias("estatus"),
    )


def trace_code_lineage(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Trace each entry in the latest edition to its origin and count the facts with the origin's code."""
    editions = list_editions(catalog)
    matches = match_editions(catalog, editions, near_misses=False)
    links = matches.filter(F.col("match_row_id").isNotNull()).select(
        "row_id",
        F.col("match_row_id").alias("origin_row_id"),
        F.lit(1).alias("n_steps"),
    )
    latest_entries = (
        catalog.filter(F.col("edition").isin(editions[-1:]))
        .join(
            _resolve_origins(links, longest_chain=len(editions) - 1), "row_id", "left"
        )
        .withColumn("origin_row_id", F.coalesce("origin_row_id", "row_id"))
    )
    return lookup_join(
        latest_entries, _entries_with_usage(catalog, facts), ["origin_row_id"], "row_id"
    ).select(
        "row_id",
        "codigo_cie10",
        "origin_row_id",
        "origin_edition",
        "origin_code",
        F.coalesce("n_steps", F.lit(0)).alias("n_steps"),
        F.coalesce("n_egresos", F.lit(0)).alias("n_egresos"),
    )


def _resolve_origins(links: DataFrame, longest_chain: int) -> DataFrame:
    """Resolve each link to its root by pointer doubling; each pass doubles the depth covered."""
    depth = 1
    while depth < longest_chain:
        links = materialize(links, "links")
        next_links = links.toDF("origin_row_id", "further", "further_steps")
        links = lookup_join(links, next_links, ["origin_row_id"], "row_id").select(
            "row_id",
            F.coalesce("further", "origin_row_id").alias("origin_row_id"),
            (F.col("n_steps") + F.coalesce("further_steps", F.lit(0))).alias("n_steps"),
        )
        depth *= 2
    return links


def _entries_with_usage(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    discharge_counts = (
        facts.groupBy(DIAGNOSIS_KEY)
        .count()
        .groupBy(alphanumeric(F.col(DIAGNOSIS_KEY)).alias("code"))
        .agg(F.sum("count").alias("n_egresos"))
    )
    entries = catalog.select(
        F.col("row_id").alias("origin_row_id"),
        F.col("edition").alias("origin_edition"),
        F.col("codigo_cie10").alias("origin_code"),
        F.nullif(alphanumeric(F.col("codigo_cie10")), F.lit("")).alias("code"),
    )
    return lookup_join(entries, discharge_counts, ["code"], "origin_row_id").drop(
        "code"
    )
