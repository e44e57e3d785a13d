"""Queries that read, validate and land downloaded files and portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans.backfill import backfill_history
from wardlake.plans.extract_profile import profile_extracts
from wardlake.plans.landing import make_mirror_fetcher, land_files
from wardlake.sources import code_lists, layouts, links
from wardlake.sources.archives import read_archive_lines
from wardlake.sources.extracts import read_delimited, read_extracts
from wardlake.sources.files import (
    ScanResult,
    filter_by_source,
    has_extension,
    report_corrupt_files,
)
from wardlake.sources.folders import create_scratch_folder
from wardlake.sources.manifest import compute_checksums, write_manifests
from wardlake.sources.parquet import check_parquet_files
from wardlake.sources.store import create_scratch_store
from wardlake.sources.tables import read_table, read_tables


def scan_latin1_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the facility catalog CSV files as strings, preserving accents and leading zeros."""
    catalogs = _read_landed_files(spark, folder, "clues").filter(has_extension("csv"))
    return read_delimited(catalogs, layouts.FACILITY_CATALOG)


def scan_pipe_bom(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pipe-delimited extracts, with or without a byte-order mark (BOM)."""
    extracts = _read_landed_files(spark, folder, "egresos").filter(has_extension("txt"))
    return read_delimited(extracts, layouts.PIPE_EXTRACT)


def resolve_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delimited extracts from all years into a common schema."""
    return read_delimited(
        _read_landed_files(spark, folder, "egresos"), layouts.DISCHARGES
    )


def scan_dbf_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-deleted records from the legacy dBASE extracts into the common schema."""
    dbf_files = _read_landed_files(spark, folder, "egresos").filter(
        has_extension("dbf")
    )
    return _get_readable_rows(spark, read_extracts(dbf_files, layouts.DISCHARGES)).drop(
        "member_no"
    )


def scan_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text lines from all readable ZIP archives."""
    return _get_readable_rows(
        spark, read_archive_lines(read_table(spark, folder, "landed_files"))
    )


def scan_parquet_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landed Parquet file as missing, unreadable or valid, with the size of valid files."""
    return check_parquet_files(_read_landed_files(spark, folder, "exports")).drop(
        "detail"
    )


def scan_catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoding, columns, size and first entries of each code list."""
    return code_lists.summarize_code_lists(
        _read_landed_files(spark, folder, "catalogos")
    )


def extract_dimension_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all code lists into one long-format table, decoding each file with its own encoding."""
    return code_lists.read_code_list_cells(
        _read_landed_files(spark, folder, "catalogos")
    )


def profile_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the pipe-delimited extracts: size, frequent values, length of stay and null sentinels."""
    return profile_extracts(
        _read_landed_files(spark, folder, "egresos"), create_scratch_store(spark)
    )


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the cleaned discharge history from all extracts and return a summary per year."""
    return backfill_history(
        _read_landed_files(spark, folder, "egresos"), create_scratch_store(spark)
    )


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write a manifest per source and return the file sizes and checksums read back from them."""
    entries = compute_checksums(read_table(spark, folder, "landed_files"))
    return write_manifests(entries, create_scratch_folder(spark, "manifests")).select(
        *entries.columns
    )


def extract_download_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the distinct data file links from each portal page as absolute URLs."""
    download_links = links.download_links(read_table(spark, folder, "portal_pages"))
    return download_links.select("page_id", "link_no", "url")


def filter_links_by_year(
    spark: SparkSession, folder: str, year: int = 2023
) -> DataFrame:
    """Return the data file links that reference the given year."""
    return links.links_of_year(extract_download_links(spark, folder), year)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published files that still need to be downloaded."""
    return links.get_pending_files(
        *read_tables(spark, folder, "portal_pages", "landed_files")
    )


def land_source_files(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Fetch one year's discharge files into an empty landing folder, using ``landed_files`` as a mirror."""
    pages, files = read_tables(spark, folder, "portal_pages", "landed_files")
    landing_root = create_scratch_folder(spark, "landing")
    return land_files(pages, make_mirror_fetcher(files), landing_root, "egresos", year)


def _read_landed_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return filter_by_source(read_table(spark, folder, "landed_files"), source)


def _get_readable_rows(spark: SparkSession, scan_result: ScanResult) -> DataFrame:
    with create_scratch_store(spark).run() as run:
        return report_corrupt_files(scan_result, run)
