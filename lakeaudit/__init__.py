"""lakeaudit: data-quality, change-data-capture, lineage and upkeep jobs for a lakehouse, on Spark.

The package is organised by what each part does:

* ``functions`` - column expressions shared by the jobs (text rendering of values, digests,
  snake_case names, SQL text tokens, storage paths).
* ``sources``   - reading tables (a folder of Parquet tables or catalog tables), the key
  registry, SQL script folders, external tables, and the schema-evolving append sink.
* ``operators`` - ``DataFrame -> DataFrame`` transformations: quality flags and quarantine,
  CDC reduction, column lineage, hierarchies, commit-log file accounting and profiles.
* ``plans``     - whole jobs over a lake folder: reports, runs that write audit tables,
  silver refreshes and table maintenance.
* ``streaming`` - the same work over tables read as streams, with checkpoints.

Every job is built from built-in Spark expressions so that Catalyst can prune columns, push
filters into the scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
