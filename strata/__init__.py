"""strata: layered (raw -> cleaned -> reporting) ETL and analytics on Spark DataFrames.

Subpackages:

* ``functions``  - Column -> Column helpers (parsing, rounding, labels).
* ``sources``    - declared schemas, file landing, table writes and write history.
* ``operators``  - generic table operators: dedup, quality rules, merges, windows, sketches.
* ``plans``      - the sales, telemetry and staff jobs built from those operators.
* ``streaming``  - Structured Streaming landing, dedup, alerts and late-data merges.
"""

__version__ = "0.1.0"
