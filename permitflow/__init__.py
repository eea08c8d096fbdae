"""permitflow: incremental loading, denormalisation, auditing and impact reporting
for a service-licensing programme, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared table schemas and readers/writers (Parquet, JSON, CSV,
  bulk-load text, JDBC).
* ``functions`` - Column expressions (ages, code decoding, national-id
  normalisation, impact metrics, report formatting, canonical text).
* ``operators`` - DataFrame -> DataFrame building blocks (projections, joins,
  deduplication, keyed loads, high-water marks, audits, allocation).
* ``plans``     - the end-to-end jobs and reports, each a function of
  ``(spark, root)`` where ``root`` is a folder holding one Parquet file per table.
* ``streaming`` - Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"
