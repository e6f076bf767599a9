"""Medallion pipeline for taxi-ride records on Apache Spark.

Raw rides are copied into a Bronze layer with lineage columns, audited and
cleaned into a date-partitioned Silver layer, and summarised into three Gold
tables (per day, per weekday and part of day, weekend against weekday).  New
Bronze loads reach Silver through a resumable Structured Streaming feed, and a
clustered rewrite of Silver lets date-range scans skip files.

Subpackages:

* ``functions`` - Column expressions (label normalisation, flags, exact rounding).
* ``sources``   - declared schemas, source readers and the versioned warehouse.
* ``operators`` - DataFrame-to-DataFrame steps: refine, summarise, audit, layout.
* ``streaming`` - the Bronze change feed and the incremental Silver load.
* ``plans``     - whole jobs: full refresh, hourly refresh, rebuild, upsert.
"""

__version__ = "0.1.0"
