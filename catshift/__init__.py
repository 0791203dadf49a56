"""Spark-native analytics for moving catalog metadata from a source catalog to its successor.

The package works on exported tables and audit-log streams: it builds dated inventories of
projects and catalog resources, resolves folder hierarchies, matches old resource names to new
ones, compares access policies across the two catalogs, reports who still uses what, and produces
scoped publish, transfer and clean-up plans with outcome reports.

Layout:

* ``functions`` - column expressions (name parsing, audit-method typing, UTC days).
* ``sources``   - reading the exported input tables and writing snapshots, ledgers and work items.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, one module per area.
* ``plans``     - the jobs a team runs, each taking ``(spark, tables_dir, ...)``.
* ``streaming`` - Structured Streaming jobs over the audit log.
"""

SOURCE_SYSTEM = "DATA_CATALOG"
TARGET_SYSTEM = "DATAPLEX"
ENTRY_GROUP = "ENTRY_GROUP"
TAG_TEMPLATE = "TAG_TEMPLATE"
