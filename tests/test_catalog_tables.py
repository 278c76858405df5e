"""Reports over catalog tables give the same answers as over landed folders."""

from civicstat.plans import jobs, waste
from civicstat.sources.tables import CatalogTables, SourceTables
from oracle import spark_rows


def test_catalog_tables_match_folders(spark, data_root):
    folder = SourceTables(spark, f"{data_root}/odd")
    for name in ("tonnage_monthly", "dataset_metadata"):
        folder.read(name).createOrReplaceTempView(name)
    catalog = CatalogTables(spark)
    got = waste.diversion_rate_by_borough(catalog.tonnage_monthly, catalog.dataset_metadata)
    want = waste.diversion_rate_by_borough(folder.tonnage_monthly, folder.dataset_metadata)
    assert spark_rows(got) == spark_rows(want)


def test_check_results_accept_an_accessor(spark, data_root):
    rows = jobs.report_check_results(spark, SourceTables(spark, f"{data_root}/odd")).collect()
    assert {r.report for r in rows} >= set(jobs.SCHEDULED_JOBS)
