"""Queries that match reported facilities and diagnoses against their master catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.standard_forms import standard_text
from wardlake.functions.text import (
    alphanumeric,
    extract_digit_runs,
    sort_numerically,
    to_ascii,
)
from wardlake.matching import editions, facilities, specs
from wardlake.matching.matcher import Matcher
from wardlake.matching.scoring import REPORT_COLUMNS
from wardlake.queries.cleaning import clean_discharges
from wardlake.queries.warehouse import get_known_facility_keys
from wardlake.sources.tables import read_table, read_tables

_MATCH_COLUMNS = ("document", "exact_key", "match_group")


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each reported facility's key and name for matching and extract the numbers in its name."""
    name = F.col("nombre_unidad")
    standardized = read_table(spark, folder, "reported_facilities").select(
        "row_id",
        alphanumeric(F.col("clues_id")).alias("key_alnum"),
        F.coalesce(to_ascii(name), F.lit("")).alias("name_ascii"),
        standard_text(name).alias("name_standard"),
    )
    numbers = sort_numerically(extract_digit_runs(F.col("name_standard")))
    return standardized.withColumn("numbers", F.array_join(numbers, ","))


def standardize_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported facility's normalized name, document, exact-match key and institution-state group."""
    standardized = specs.describe_facilities(
        read_table(spark, folder, "reported_facilities")
    )
    return standardized.select("row_id", "name", *_MATCH_COLUMNS)


def standardize_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported diagnosis's normalized description, document, exact-match key and chapter."""
    standardized = specs.describe_diagnoses(
        read_table(spark, folder, "reported_diagnoses")
    )
    return standardized.select("row_id", "description", *_MATCH_COLUMNS)


def match_prepare_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facility master deduplicated by exact-match key, keeping the first catalog row."""
    return _fit_facility_matcher(spark, folder).master.select(
        F.col("id").alias("row_id"), *_MATCH_COLUMNS
    )


def tfidf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit TF-IDF on the facility master and return its vocabulary with inverse document frequencies."""
    return _fit_facility_matcher(spark, folder).vocabulary.select(
        "term", "doc_freq", "idf"
    )


def tfidf_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Return L2-normalized TF-IDF weights for each reported facility, using the master vocabulary."""
    return _fit_facility_matcher(spark, folder).transform(
        _read_reported_facilities(spark, folder)
    )


def cosine_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of reported and master facilities whose cosine similarity meets the threshold."""
    min_cosine = specs.FACILITY_SPEC.threshold / 100
    pairs = _fit_facility_matcher(spark, folder).similar_pairs(
        _read_reported_facilities(spark, folder), min_cosine
    )
    return pairs.withColumnRenamed("master_id", "master_row_id")


def match_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar master facilities per reported facility, with penalties and scores."""
    candidates = _fit_facility_matcher(spark, folder).candidates(
        _read_reported_facilities(spark, folder)
    )
    return candidates.withColumnRenamed("master_id", "master_row_id")


def match_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best catalog match for each reported facility, keeping unmatched rows."""
    matches = _fit_facility_matcher(spark, folder).match(
        _read_reported_facilities(spark, folder)
    )
    return matches.select("row_id", *REPORT_COLUMNS)


def match_facilities_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the same matches as :func:`match_facilities` more cheaply by pruning below-threshold candidates."""
    matches = _fit_facility_matcher(spark, folder).match(
        _read_reported_facilities(spark, folder), near_misses=False
    )
    master_row_id = F.col("master_id").alias("master_row_id")
    return matches.select("row_id", master_row_id, "puntaje_similitud", "estatus")


def match_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best match in the latest catalog edition for each hospital-reported diagnosis."""
    reported, catalog = read_tables(
        spark, folder, "reported_diagnoses", "diagnosis_catalog"
    )
    latest_catalog = catalog.filter(
        F.col("edition").isin(editions.list_editions(catalog)[-1:])
    )
    return (
        Matcher(specs.DIAGNOSIS_SPEC)
        .fit(latest_catalog)
        .match(reported)
        .select("row_id", *REPORT_COLUMNS)
    )


def match_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Match each raw catalog row to the facility dimension, even if its key has changed."""
    catalog, facility_dim = read_tables(spark, folder, "raw_facilities", "dim_clues")
    matches = (
        Matcher(specs.FACILITY_SITE_SPEC).fit(facility_dim, "clues_id").match(catalog)
    )
    return matches.select("row_id", "clave_match", "score", "estatus")


def match_diagnosis_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best match in the previous edition for each diagnosis catalog entry."""
    return editions.match_editions(read_table(spark, folder, "diagnosis_catalog"))


def recode_fact_history(
    spark: SparkSession, folder: str, edition: int = 2023
) -> DataFrame:
    """Map each stored discharge's diagnosis to its code in the given catalog edition."""
    facts, catalog = read_tables(spark, folder, "fact_egresos", "diagnosis_catalog")
    return editions.recode_facts(facts, catalog, edition)


def diagnosis_code_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each current diagnosis to its earliest code and count the discharges stored under that code."""
    return editions.trace_code_lineage(
        *read_tables(spark, folder, "diagnosis_catalog", "fact_egresos")
    )


def repair_facility_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely correction for each unknown facility key in the incoming discharges."""
    return facilities.repair_keys(
        clean_discharges(spark, folder),
        get_known_facility_keys(spark, folder),
        _read_reported_facilities(spark, folder),
        _fit_facility_matcher(spark, folder),
    )


def facility_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each reported facility to a cluster of records that refer to the same facility."""
    return facilities.cluster_duplicates(_read_reported_facilities(spark, folder))


def _fit_facility_matcher(spark: SparkSession, folder: str) -> Matcher:
    return Matcher(specs.FACILITY_SPEC).fit(read_table(spark, folder, "raw_facilities"))


def _read_reported_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reported_facilities")
