"""Command-line interface: ``python -m wardlake <job> ...``.

Each job is a function whose signature defines its CLI arguments: positional parameters become
positional arguments, and keyword-only parameters become options. The *tables* argument accepts a
table store or a directory of ``<table>.parquet``. Only the first rows of a result are displayed;
for jobs that do not otherwise save their result, ``--output`` writes it in full.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardlake.matching import specs
from wardlake.matching.matcher import Matcher
from wardlake.operators.validation_log import summarize_findings
from wardlake.plans import (
    backfill,
    catalogs,
    clean,
    extract_profile,
    ingest,
    landing,
    load,
    new_stays,
    report,
    sql,
    stay_prediction,
    validation,
)
from wardlake.plans.load_steps import DIAGNOSES, FACILITIES, FACT_TABLE
from wardlake.session import build_session
from wardlake.sources.files import read_folder
from wardlake.sources.store import TableStore, open_tables
from wardlake.sources.tables import with_row_ids
from wardlake.streaming import loads, monitors
from wardlake.streaming.feeds import (
    DISCHARGE_FEED_SCHEMA,
    FACILITY_FEED_SCHEMA,
    reset_stream_checkpoint,
    read_feed,
)

_MAX_DISPLAY_ROWS = 100
_MATCH_SPECS = {
    "facilities": specs.FACILITY_SPEC,
    "sites": specs.FACILITY_SITE_SPEC,
    "diagnoses": specs.DIAGNOSIS_SPEC,
}
_STREAMS = {
    "facts": (DISCHARGE_FEED_SCHEMA, loads.load_facts),
    "stays": (DISCHARGE_FEED_SCHEMA, loads.dedup_stays),
    "facilities": (FACILITY_FEED_SCHEMA, loads.upsert_facilities),
    "monthly-alos": (DISCHARGE_FEED_SCHEMA, monitors.track_monthly_alos),
    "quality": (DISCHARGE_FEED_SCHEMA, monitors.track_daily_quality),
}


def _adopt(spark: SparkSession, folder: str, warehouse: str, names: list[str]) -> None:
    """Initialize a warehouse from existing <name>.parquet tables without copying them."""
    TableStore(spark, warehouse).adopt(folder, names)


def _land(
    spark: SparkSession,
    tables: str,
    root: str,
    source: str,
    *,
    year: int | None = None,
    discover_only: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fetch the files linked in portal_pages from landed_files into the landing zone."""
    inputs = open_tables(spark, tables)
    fetch = landing.make_mirror_fetcher(inputs["landed_files"])
    pages = inputs["portal_pages"]
    return _write_if_requested(
        landing.land_files(
            pages, fetch, root, source, year, discover_only=discover_only
        ),
        output,
    )


def _profile(spark: SparkSession, extracts: str, output: str) -> DataFrame:
    """Profile the pipe-delimited extracts in a directory."""
    files = read_folder(spark, extracts, "egresos")
    return extract_profile.profile_extracts(files, TableStore(spark, output))


def _backfill(spark: SparkSession, extracts: str, output: str) -> DataFrame:
    """Backfill a cleaned history from a directory of extracts in any layout or archive format."""
    files = read_folder(spark, extracts, "egresos")
    return backfill.backfill_history(files, TableStore(spark, output))


def _ingest(
    spark: SparkSession, delivery: str, output: str, *, single_line: bool = False
) -> DataFrame:
    """Ingest a delivery's Latin-1 CSV files into tables with string columns."""
    return ingest.ingest(spark, delivery, output, multiline=not single_line)


def _clean(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Clean the ingested tables and write the two staging tables."""
    raw = open_tables(spark, tables)
    return clean.run_cleaning(
        raw["raw_discharges"], raw["raw_facilities"], TableStore(spark, output)
    )


def _load(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    *,
    run_id: str | None = None,
    strict: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Run the full ETL pipeline from a delivery's CSV files to the star schema."""
    return load.run_full_etl(
        spark,
        delivery,
        warehouse,
        run_id=run_id,
        strict=strict,
        multiline=not single_line,
    )


def _load_increment(
    spark: SparkSession, tables: str, warehouse: str, run_id: str
) -> None:
    """Load ingested discharges idempotently by run ID; safe to rerun after an interruption."""
    raw_df = open_tables(spark, tables)["raw_discharges"]
    load.load_increment(TableStore(spark, warehouse), run_id, raw_df)


def _load_batches(
    spark: SparkSession, tables: str, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Load each batch of ingested discharges atomically."""
    raw_df = open_tables(spark, tables)["raw_discharges"]
    return _write_if_requested(
        load.load_atomic_batches(TableStore(spark, warehouse), raw_df), output
    )


def _load_new(
    spark: SparkSession, tables: str, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Load stays from ingested discharges, skipping those already in the warehouse."""
    raw_df = open_tables(spark, tables)["raw_discharges"]
    return _write_if_requested(
        new_stays.load_new_stays(TableStore(spark, warehouse), raw_df), output
    )


def _load_extracts(spark: SparkSession, extracts: str, warehouse: str) -> DataFrame:
    """Load new stays from a directory of published extracts in any layout or archive format."""
    appended_df = new_stays.load_extracts(
        TableStore(spark, warehouse), read_folder(spark, extracts, "egresos")
    )
    return appended_df.selectExpr(
        "count(*) AS n_appended", "count(DISTINCT file_id) AS n_files"
    )


def _load_codes(
    spark: SparkSession, lists: str, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Add codes from a directory of code lists to the category dimensions."""
    files = read_folder(spark, lists, "catalogos")
    return _write_if_requested(
        catalogs.load_code_lists(TableStore(spark, warehouse), files), output
    )


def _load_diagnoses(spark: SparkSession, archives: str, warehouse: str) -> DataFrame:
    """Merge a directory of zipped diagnosis lists into the diagnosis dimension."""
    files = read_folder(spark, archives, "cie10")
    return (
        catalogs.load_diagnosis_catalog(TableStore(spark, warehouse), files)
        .groupBy("action")
        .count()
    )


def _stream(
    spark: SparkSession,
    feed: str,
    inbox: str,
    warehouse: str,
    *,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> None:
    """Process the available Parquet files; with --every, keep running at that trigger interval."""
    schema, start_query = _STREAMS[feed]
    stream_df = read_feed(spark, inbox, schema, files_per_batch)
    start_query(stream_df, TableStore(spark, warehouse), every=every).awaitTermination()


def _forget_stream(spark: SparkSession, warehouse: str, name: str) -> None:
    """Reset a stream whose checkpoint _streams/<name> was lost so it can restart with a new one."""
    reset_stream_checkpoint(TableStore(spark, warehouse), name)


def _validate(spark: SparkSession, tables: str, report_file: str) -> None:
    """Write the data-quality report and exit with an error if any check failed."""
    summary_df = summarize_findings(
        validation.validate_folder(spark, tables, report_file)
    )
    summary_df.show()
    if summary_df.first()["has_failures"]:
        raise SystemExit(f"Validation failed; see {report_file}")


def _report(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write the warehouse's KPIs, chart data and data-quality findings."""
    return report.write_report(open_tables(spark, tables), output)


def _sql(
    spark: SparkSession,
    tables: str,
    query: str,
    *,
    parameters: str = "{}",
    count: bool = False,
    output: str | None = None,
) -> DataFrame | None:
    """Run a query with :name parameters, given as a JSON object; --count prints one integer."""
    arguments = spark, open_tables(spark, tables), query, json.loads(parameters)
    return (
        print(sql.run_count(*arguments))
        if count
        else _write_if_requested(sql.run_sql(*arguments), output)
    )


def _match(
    spark: SparkSession, kind: str, master: str, inputs: str, output: str
) -> DataFrame:
    """Match a Parquet table against a master table and write the result to a new directory."""
    matcher = Matcher(_MATCH_SPECS[kind]).fit(with_row_ids(spark.read.parquet(master)))
    return (
        _write_if_requested(
            matcher.match(with_row_ids(spark.read.parquet(inputs))), output
        )
        .groupBy("estatus")
        .count()
    )


def _train(
    spark: SparkSession, tables: str, model: str, *, test_from: int | None = None
) -> None:
    """Train and save the length-of-stay model; with --test-from YYYYMMDD, backtest from that date on."""
    warehouse = open_tables(spark, tables)
    inputs = warehouse[FACT_TABLE], warehouse[FACILITIES], warehouse[DIAGNOSES]
    if test_from is None:
        stay_prediction.train(*inputs, model)
    else:
        stay_prediction.backtest(*inputs, model, test_from)


def _score(
    spark: SparkSession, tables: str, warehouse: str, model: str, output: str
) -> None:
    """Write a saved model's length-of-stay predictions for ingested discharges to a new directory."""
    raw_df = open_tables(spark, tables)["raw_discharges"]
    warehouse_tables = open_tables(spark, warehouse)
    stay_prediction.score(
        raw_df, warehouse_tables[FACILITIES], warehouse_tables[DIAGNOSES], model
    ).write.parquet(output)


def _write_if_requested(df: DataFrame, output: str | None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back; return it as is if ``output`` is None."""
    if output is None:
        return df
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


_JOBS = {
    "adopt": _adopt,
    "land": _land,
    "profile": _profile,
    "backfill": _backfill,
    "ingest": _ingest,
    "clean": _clean,
    "load": _load,
    "load-increment": _load_increment,
    "load-batches": _load_batches,
    "load-new": _load_new,
    "load-extracts": _load_extracts,
    "load-codes": _load_codes,
    "load-diagnoses": _load_diagnoses,
    "stream": _stream,
    "forget-stream": _forget_stream,
    "validate": _validate,
    "report": _report,
    "sql": _sql,
    "match": _match,
    "train": _train,
    "score": _score,
}

# argparse options for arguments that are not plain strings.
_ARGUMENT_OPTIONS: dict[str, dict[str, Any]] = {
    "names": {"nargs": "+"},
    "kind": {"choices": list(_MATCH_SPECS)},
    "feed": {"choices": list(_STREAMS)},
    "year": {"type": int},
    "test_from": {"type": int},
    "files_per_batch": {"type": int},
    "single_line": {
        "action": "store_true",
        "help": "no value holds a line break, so files can be split",
    },
    "count": {"action": "store_true"},
    "discover_only": {"action": "store_true"},
    "strict": {"action": "store_true"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and display its result."""
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Hospital-discharge jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in _JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    arguments = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    result = arguments.pop("job")(build_session(), **arguments)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame | None]
) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = _ARGUMENT_OPTIONS.get(parameter.name, {})
        if parameter.kind is parameter.KEYWORD_ONLY:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(option, default=parameter.default, **kwargs)
        else:
            parser.add_argument(parameter.name, **kwargs)
