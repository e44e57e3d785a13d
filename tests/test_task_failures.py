"""Check that write jobs produce the same result when tasks fail midway and are retried."""

from pyspark import TaskContext

from tests.deliveries import SAMPLE_FACILITIES, discharges, facilities
from tests.made_up_files import make_file_table, make_page_table, make_zip
from tests.support import collect_sorted_rows
from wardlake.operators.kpis import monthly_totals
from wardlake.plans.landing import make_mirror_fetcher, land_files
from wardlake.plans.load import load_increment, load_warehouse


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it emits them."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retries_do_not_duplicate_facts(spark, store):
    raw_df = fail_first_attempt(discharges(spark, {}, {}, {"edad": "130"}))
    load_warehouse(
        store, raw_df, fail_first_attempt(facilities(spark, *SAMPLE_FACILITIES))
    )
    load_increment(store, "second", raw_df)
    assert collect_sorted_rows(monthly_totals(store.read("fact_egresos"))) == [
        (202312, 4, 4, 20)
    ]
    assert store.read("rejected_discharges").count() == 2


def test_task_retries_do_not_duplicate_landed_files(spark, tmp_path):
    archive = make_zip(("a.csv", b"a"))
    fetch = make_mirror_fetcher(make_file_table(spark, ("a.zip", archive)))
    pages_df = make_page_table(spark, ("egresos", "<a href='a.zip'>"))
    landed_df = land_files(
        pages_df,
        lambda links_df: fail_first_attempt(fetch(links_df)),
        str(tmp_path),
        "egresos",
    )
    assert collect_sorted_rows(landed_df, "file", "status", "n_extracted") == [
        ("a.zip", "landed", 1)
    ]
    assert (tmp_path / "egresos" / "a.zip").read_bytes() == archive
