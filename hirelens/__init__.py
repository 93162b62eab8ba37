"""hirelens: staffing-business analytics and data-quality checks on Spark.

The package turns a staffing agency's vacancy, recruiter and marketing tables into
cleaned feeds, layered models, KPI reports, data tests and migration parity checks.
Every operator takes and returns Spark DataFrames built from built-in functions, so
Catalyst plans, prunes and distributes the work.

Subpackages:

* ``functions``  shared column expressions (ratios, rounding, dates, text cleaning)
* ``sources``    typed loaders and sinks (Parquet, CSV, JSON, published layers)
* ``operators``  the DataFrame operators, one module per subject
* ``plans``      whole jobs over a folder of tables (reports, builds, cleaning runs)
* ``streaming``  Structured Streaming versions of the cleaning, upsert and funnel jobs
"""

__version__ = "0.1.0"
