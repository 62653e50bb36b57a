"""fundlake: membership, claims, billing and case analytics as Spark jobs.

Layers:

* ``fundlake.sources``   - reading landed extracts and writing silver tables.
* ``fundlake.functions`` - Column expressions (dates, rules, text).
* ``fundlake.operators`` - reusable DataFrame operators (as-of joins, windows,
  reshaping, data-quality checks).
* ``fundlake.plans``     - the reporting and modelling jobs built from them.
* ``fundlake.streaming`` - Structured Streaming ingest.

Every job is a function from DataFrames (or a table folder) to a DataFrame, so
Catalyst sees one plan and can prune, push down and pick join strategies.
"""

__version__ = "0.1.0"
