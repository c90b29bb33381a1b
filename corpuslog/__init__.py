"""corpuslog: Spark-native jobs for play scripts, service logs, indicator tables and wiki dumps.

The package is organised by role:

* ``sources``   - readers and writers (text, CSV, Parquet, literal values, wiki XML pages).
* ``functions`` - Column expressions: text normalisation, EDN attribute extraction, decimal
  text parsing, wikitext parsing.  They build Catalyst expressions and never call Python per row.
* ``operators`` - DataFrame -> DataFrame building blocks: grouping, ranking, top-k, sketches,
  graph iterations, sessionisation.
* ``plans``     - end-to-end jobs over the tables of a data folder, one function per job.
* ``streaming`` - Structured Streaming versions of the log and word-count jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
