"""coursecast: demand, revenue and pricing analytics for a course catalog on Spark.

The package turns a course platform's raw ledger (enrollments), catalog (courses)
and staff (teachers) into one fact row per sold course, profiles those facts,
trains and compares regression models for demand and revenue, and scores what-if
scenarios and price sweeps for a whole catalog in one distributed job.

Layout:

- ``sources``   declared schemas, readers, landing, CSV hand-off, model bundles
- ``functions`` column expressions (bins, parsing, exact money sums, grids)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs and the named queries built from the operators
- ``streaming`` Structured Streaming versions of the preparation jobs
"""

__version__ = "0.1.0"
