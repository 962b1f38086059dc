"""Batch loading, cleansing and profiling of landing files and tables on Spark.

The package is plain functions over DataFrames; the caller owns the SparkSession.

* ``sources``    - readers for delimited landing files, text, file listings and tables
* ``functions``  - column expressions for tax-ID and phone cleansing, number parsing
* ``operators``  - filters, projections, stamps, joins, aggregates and audit steps
* ``sinks``      - partition overwrites, appends, exports, archives and quarantine
* ``catalog``    - databases, managed and external tables, partitions and views
* ``plans``      - whole jobs: directory loads, yearly profiles, table cleansing
* ``streaming``  - the directory load as a restartable file stream
"""

__version__ = "0.1.0"
