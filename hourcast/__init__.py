"""Incident and weather analytics on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (landed-table
scans and versioned tables), ``operators`` (DataFrame operators), ``plans``
(reports and jobs over a data folder) and ``streaming`` (Structured
Streaming jobs).
"""

__version__ = "0.1.0"
