"""Reading-session embeddings on Spark.

The library turns raw encyclopedia request logs into anonymous reading
sessions, learns skip-gram item vectors from those sessions, and answers
nearest-neighbour, cross-language and recommendation queries.  Every
operator is a function from DataFrames to a DataFrame, so steps compose
with ``DataFrame.transform`` and Catalyst plans the whole chain.

Subpackages:

``functions``  column expressions (URL decoding, timestamps, vector math)
``sources``    readers and writers for tables and the text/binary formats
``operators``  filters, joins, aggregations and windows of each stage
``plans``      composite jobs: histories, sessions, releases
``streaming``  incremental and Structured Streaming variants
``jobs``       each job bound to a folder of input tables
"""

__version__ = "0.1.0"
