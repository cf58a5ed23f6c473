"""civic_reports: Spark jobs that clean residents' appeals to city services and build period reports.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), column functions
(``functions``), readers and writers (``sources``), report compositions (``plans``) and a
shift-count stream (``streaming``).  Everything is expressed with the DataFrame API so that
Catalyst plans the scans, joins and aggregates.
"""

__all__ = ["rules", "tables", "session"]
