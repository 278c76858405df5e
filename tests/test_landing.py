"""Tables landed partitioned by period keep results and prune at run time."""

import contextlib
import io
import os

from civicstat.plans import buildings, indicators
from civicstat.sources.tables import SourceTables, land_table
from oracle import spark_rows


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_partitioned_landing_prunes_and_keeps_results(spark, data_root, scratch):
    src = SourceTables(spark, f"{data_root}/odd")
    base = os.path.join(scratch, "landed")
    land_table(src.building_benchmarks, base, "building_benchmarks", ("report_year",))
    land_table(src.mmr_indicators, base, "mmr_indicators", ("fiscalyear",))
    land_table(src.dataset_metadata, base, "dataset_metadata")
    part = SourceTables(spark, base)

    shares = buildings.building_grade_shares(part.building_benchmarks)
    assert spark_rows(shares) == spark_rows(buildings.building_grade_shares(src.building_benchmarks))
    assert "PartitionFilters: [isnotnull(report_year" in _plan(shares)

    annual = indicators.indicator_annual(part.mmr_indicators, part.dataset_metadata)
    want = indicators.indicator_annual(src.mmr_indicators, src.dataset_metadata)
    assert spark_rows(annual.select(*want.columns)) == spark_rows(want)
    assert "PartitionFilters: [isnotnull(fiscalyear" in _plan(annual)
