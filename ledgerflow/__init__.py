"""ledgerflow: batch and streaming analytics over cryptocurrency feeds on Spark.

Blocks, exchange-rate ticks, community comments and tweets arrive as keyed
JSON messages, are validated against fixed schemas and archived as tables, and
are then queried in batch (prices per pair, block statistics, the market price
at each block) or kept up to date by Structured Streaming jobs.

Layout:
    functions  column expressions (time buckets, tokenizer, JSON checks, codecs)
    sources    reading and writing tables, archives and message folders
    operators  DataFrame -> DataFrame building blocks shared by batch and streams
    plans      one function per query, taking (spark, folder) and returning a DataFrame
    streaming  continuous jobs: archiving, running counts, speed-layer prices
"""

__version__ = "0.1.0"
