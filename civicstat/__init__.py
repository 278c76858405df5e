"""civicstat: city climate indicator reports as Spark DataFrame jobs.

Raw extracts of public open-data tables (waste tonnage, agency indicators,
vehicle registrations, building benchmarks, solar projects, emissions
inventory, air quality) are reduced to small, validated indicator tables.

Layout:

* ``functions``  -- Column-level helpers (periods, number parsing, points).
* ``operators``  -- DataFrame -> DataFrame building blocks (shares, latest
  snapshot, reshaping, checks, audits).
* ``sources``    -- Readers for landed tables and JSON extracts.
* ``sinks``      -- CSV and GeoJSON writers with check-gated publishing.
* ``plans``      -- The report queries, one module per subject.
* ``streaming``  -- Incremental versions of reports over arriving files.
"""

__version__ = "0.1.0"
