"""Queries: one function per question, taking (spark, folder) and returning a DataFrame.

``folder`` holds the archived tables as ``<name>.parquet``. Functions whose
work includes writing (archives, merged tables, stream sinks) write under a
fresh folder below the session's checkpoint directory and return what they
wrote, read back as a batch DataFrame.
"""
