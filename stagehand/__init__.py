"""stagehand: Spark-native jobs that turn raw delimited drops into clean, typed tables.

The package is organised by what a piece of code does:

* ``functions``  - ``Column -> Column`` helpers (tokens, keyword flags, dates, numbers, missing values)
* ``sources``    - readers and writers for CSV, tab-separated text, Parquet and JDBC
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (cleaning, profiling, de-duplication,
                   typing, catalog tables, approximate statistics, similarity, classification)
* ``streaming``  - file-arrival ingestion with Structured Streaming
* ``plans``      - the jobs themselves; each reads its input tables and returns a DataFrame
"""

__version__ = "0.1.0"
