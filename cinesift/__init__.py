"""cinesift: Spark-native cleaning, profiling and reporting for messy film catalogues.

The package turns crawled catalogue rows (every field text, full of units, padding,
overflows, repeated crawls and late arrivals) into one typed row per film, and runs the
standard catalogue reports on top: distributions, trends, rankings, co-occurrence,
word frequencies and bucket reconciliation. Everything is expressed with DataFrame
operators and built-in Spark expressions, so Catalyst prunes, pushes down and plans it.

Layout:
    functions/  column expressions (scrubbing, lenient casts, splitting, exact means)
    operators/  generic DataFrame -> DataFrame operators (cleaning, profiling, aggregates)
    sources/    readers and writers (CSV, text, bucket listings, shared folders)
    plans/      the catalogue jobs and analyses built from the pieces above
    streaming/  restartable Structured Streaming jobs (catalogue ingest, word counts)

``python -m cinesift <job>`` runs the cleaning job, the report, the word count, the smoke
check, the benchmark or the streaming ingest from the command line.
"""

__version__ = "0.1.0"
