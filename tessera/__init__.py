"""tessera: batch and streaming data jobs for sales, customer, weather,
population, hospital-admissions and equipment data, written as Spark
DataFrame programs.

Sub-packages:

* ``functions`` - Column -> Column helpers that read landed text into typed values.
* ``sources``   - readers for CSV/TSV/JSON files, landed API payloads and HTTP fetching.
* ``operators`` - reusable DataFrame -> DataFrame steps (reshaping, ranking,
  interval joins, sketches, merges, table management).
* ``plans``     - the end-to-end jobs, one function per published result.
* ``streaming`` - Structured Streaming versions of the ingest and totals jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
