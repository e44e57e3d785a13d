"""Load dimensions from the code lists and diagnosis archives published with the data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import decode
from wardlake.functions.numbers import to_integer
from wardlake.functions.text import alphanumeric, fold, strip
from wardlake.operators.constraints import (
    MAX_DIAGNOSIS_LENGTH,
    filter_accepted,
    filter_rejected,
    add_violations,
)
from wardlake.operators.enrichment import DIAGNOSIS_TEXT_COLUMNS
from wardlake.operators.joins import filter_new_rows, first_per_key, lookup_join
from wardlake.plans import load_steps as steps
from wardlake.schema import CATEGORIES, PLACEHOLDER_DIAGNOSIS, SEX, Category
from wardlake.session import run_concurrently
from wardlake.sources import layouts
from wardlake.sources.code_lists import read_code_list_entries
from wardlake.sources.extracts import read_extracts
from wardlake.sources.files import has_extension, report_corrupt_files
from wardlake.sources.folders import materialize
from wardlake.sources.store import TableStore

REJECTED_CODES = "rejected_codes"
REJECTED_DIAGNOSES = "rejected_diagnoses"
PUBLISHED_DIAGNOSES_TABLE = "published_diagnoses"

# Target dimension for each published code list.
DIMENSION_BY_CODE_LIST = {
    "CATSEXO.CSV": "dim_sexo",
    "CATPROCEDENCIA.CSV": "dim_procedencia",
    "CATTIPOSERV.CSV": "dim_tipo_ingreso",
    "CATMOTEGRESO.CSV": "dim_motivo_egreso",
}

_MEMBER_KEY = ["dimension", "codigo"]
_LONGEST_LABEL = 150
_LONGEST_SEX_LABEL = 50
_LONGEST_GROUP = 250


def load_code_lists(store: TableStore, files: DataFrame) -> DataFrame:
    """Insert missing codes into the category dimensions, using the latest list that contains each code.

    The load is idempotent: existing members are unchanged, and invalid records go to ``rejected_codes``.
    Returns every member with its source ``file_id`` (if inserted by this run), the number of files that
    list it (``n_files``), and how many of those have a different description (``n_conflicts``).
    """
    validated = materialize(_validate_codes(files), "codes")
    valid_codes = filter_accepted(validated)
    with store.run() as run:
        steps.seed_categories(run)
        existing = steps.read_category_members(run)
        latest = first_per_key(
            valid_codes, _MEMBER_KEY, [F.desc("file_id"), "record_no"]
        )
        new_members = materialize(
            filter_new_rows(latest, existing, _MEMBER_KEY).select(
                *existing.columns, "file_id"
            ),
            "members",
        )

        def append_members(category: Category) -> None:
            members = new_members.filter(F.col("dimension") == category.table).select(
                "codigo", "descripcion"
            )
            run.append(
                category.table, members.toDF(category.key, category.label_column)
            )

        run_concurrently(
            run.spark,
            partial(
                steps.add_members,
                run,
                REJECTED_CODES,
                filter_rejected(validated),
                ["file_id", "record_no"],
            ),
            *(partial(append_members, category) for category in CATEGORIES),
        )
    return _add_agreement_counts(
        existing.unionByName(new_members, allowMissingColumns=True), valid_codes
    )


def load_diagnosis_catalog(store: TableStore, archives: DataFrame) -> DataFrame:
    """Load the diagnosis catalog from ZIP archives and upsert it into the dimension.

    Records are deduplicated by code, ignoring dots and keeping the most recently landed. Each one fills in
    matching placeholders or is inserted as a new member; other members are unchanged. Valid records go to
    ``published_diagnoses`` and invalid ones to ``rejected_diagnoses``. The load is idempotent. Returns the
    merged dimension with each row's ``action`` ('filled', 'inserted' or 'kept') and source ``file_id``.
    """
    lineage_columns = ["file_id", "member_no", "record_no"]
    with store.run() as run:
        scan = read_extracts(
            archives.filter(has_extension("zip")), layouts.DIAGNOSIS_CATALOG, [".csv"]
        )
        records = lookup_join(
            report_corrupt_files(scan, run),
            archives.select("file_id", "landed_at"),
            ["file_id"],
            "record_no",
        )
        validated = _validate_diagnoses(records)
        run_concurrently(
            run.spark,
            partial(
                steps.add_members,
                run,
                PUBLISHED_DIAGNOSES_TABLE,
                filter_accepted(validated),
                lineage_columns,
            ),
            partial(
                steps.add_members,
                run,
                REJECTED_DIAGNOSES,
                filter_rejected(validated),
                lineage_columns,
            ),
        )
        order = [F.desc("landed_at"), F.desc("file_id"), "member_no", "record_no"]
        latest = materialize(
            first_per_key(run.read(PUBLISHED_DIAGNOSES_TABLE), ["code"], order),
            "winners",
        )
        existing = run.read_if_present(steps.DIAGNOSES) or latest.select(
            *layouts.DIAGNOSIS_CATALOG
        ).limit(0)
        merged = _upsert_diagnoses(existing, latest)
        run.replace(steps.DIAGNOSES, merged.select(*existing.columns))
    return merged


def _validate_codes(files: DataFrame) -> DataFrame:
    dimension = decode(F.upper("file_name"), DIMENSION_BY_CODE_LIST)
    entries = read_code_list_entries(files.filter(dimension.isNotNull())).withColumns(
        {
            "dimension": dimension,
            "codigo": to_integer(F.col("code")),
            "descripcion": fold(F.col("meaning")),
        }
    )
    length = F.coalesce(F.length("descripcion"), F.lit(0))
    max_length = F.when(F.col("dimension") == SEX.table, _LONGEST_SEX_LABEL).otherwise(
        _LONGEST_LABEL
    )
    rules = {
        "codigo_integer": F.isnotnull("codigo"),
        "descripcion_not_empty": length > 0,
        "descripcion_length": length <= max_length,
    }
    return add_violations(
        entries.withColumn("descripcion", strip(F.col("descripcion"))), rules
    )


def _add_agreement_counts(members: DataFrame, valid_codes: DataFrame) -> DataFrame:
    # A file agrees with a member if its min and max descriptions both match. Pre-aggregating on that pair
    # limits the join to a few rows per member, even though every list repeats the same codes.
    min_max_aggs = F.min("descripcion").alias("low"), F.max("descripcion").alias("high")
    file_counts = (
        valid_codes.groupBy(*_MEMBER_KEY, "file_id")
        .agg(*min_max_aggs)
        .groupBy(*_MEMBER_KEY, "low", "high")
        .count()
    )
    has_conflict = (F.col("low") != F.col("descripcion")) | (
        F.col("high") != F.col("descripcion")
    )
    return (
        members.join(file_counts, _MEMBER_KEY, "left")
        .groupBy(*members.columns)
        .agg(
            F.sum("count").alias("n_files"),
            F.sum(F.when(has_conflict, F.col("count"))).alias("n_conflicts"),
        )
        .fillna(0, ["n_files", "n_conflicts"])
    )


def _validate_diagnoses(records: DataFrame) -> DataFrame:
    trimmed_columns = {
        name: F.nullif(strip(F.col(name)), F.lit(""))
        for name in layouts.DIAGNOSIS_CATALOG
    }
    rules = {
        "codigo_not_empty": F.col("code") != "",
        "codigo_length": F.length("code") <= MAX_DIAGNOSIS_LENGTH,
        "descripcion_not_null": F.isnotnull("descripcion"),
        "grupo_length": F.length("grupo_cie10") <= _LONGEST_GROUP,
        "capitulo_length": F.length("capitulo_cie10") <= _LONGEST_GROUP,
    }
    return add_violations(
        records.withColumns(trimmed_columns).withColumn(
            "code", alphanumeric(F.col("codigo_cie10"))
        ),
        rules,
    )


def _upsert_diagnoses(existing: DataFrame, updates: DataFrame) -> DataFrame:
    target = existing.withColumn("code", alphanumeric(F.col("codigo_cie10")))
    source = updates.select(
        "code", F.struct(*DIAGNOSIS_TEXT_COLUMNS, "file_id").alias("winner")
    )
    should_fill = (F.col("descripcion") == PLACEHOLDER_DIAGNOSIS) & F.isnotnull(
        "winner"
    )
    updated = lookup_join(target, source, ["code"], "codigo_cie10").withColumns(
        {
            **{
                name: F.when(should_fill, F.col("winner")[name]).otherwise(F.col(name))
                for name in DIAGNOSIS_TEXT_COLUMNS
            },
            "action": F.when(should_fill, "filled").otherwise("kept"),
            "file_id": F.when(should_fill, F.col("winner.file_id")),
        }
    )
    inserted = filter_new_rows(updates, target, ["code"]).select(
        F.upper("code").alias("codigo_cie10"),
        *DIAGNOSIS_TEXT_COLUMNS,
        F.lit("inserted").alias("action"),
        "file_id",
    )
    return updated.drop("code", "winner").unionByName(
        inserted, allowMissingColumns=True
    )
