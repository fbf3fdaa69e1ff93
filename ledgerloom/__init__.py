"""ledgerloom: retail warehouse loading, data quality, profiling and sales reporting on Spark.

Every job is a composition of DataFrame operations, so Catalyst plans it and the
work scales with the cluster:

* ``ledgerloom.functions``  - column expressions: text clean-up and strict parsing.
* ``ledgerloom.sources``    - fixed source schemas, file readers and writers, layer tables.
* ``ledgerloom.operators``  - reusable DataFrame -> DataFrame operators (dedupe, keys,
  slowly changing dimensions, profiling, checks, joins, aggregates).
* ``ledgerloom.plans``      - the warehouse load, reports and flat-file jobs, each a
  function of ``(spark, source_dir)``.
* ``ledgerloom.streaming``  - file-triggered and stateful streaming loads.
"""

__version__ = "0.1.0"
