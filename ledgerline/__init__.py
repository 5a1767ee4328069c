"""ledgerline: customer-behaviour analytics for retail banking on Apache Spark.

The library turns a bank's operational tables and their change stream into
mergeable daily state, per-customer behavioural baselines and counterpart
profiles, and compares every live event with them to emit pattern and insight
codes. Every operator is a plain ``DataFrame -> DataFrame`` function with its
parameters passed explicitly, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.

Subpackages:

* ``sources``   - table readers, change-envelope decoding and sinks
* ``functions`` - column expressions: dates, keyed hashing, statistics
* ``operators`` - rollups, baselines, counterparts, windows, joins, rules
* ``plans``     - end-to-end jobs over a folder of tables
* ``streaming`` - Structured Streaming versions of the ingest and rollups
"""

from ledgerline.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
