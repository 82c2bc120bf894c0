"""tickerpulse: stock attention analytics on Spark.

Turns carrier click logs, portfolio pages, scored traffic and finance news into
search, visit and follow heat per stock, with rollups, deltas, alerts,
traffic-quality corrections, backfills and news hot words.

Layout:
    sources/    typed readers for every input table, landed feed, log and lookup file
    functions/  column expressions shared by the operators (time, rules, numbering)
    operators/  DataFrame -> DataFrame building blocks, and writers of results
    plans/      named jobs that read a table folder and return a result; runs that land it
    streaming/  Structured Streaming jobs built from the same operators
    __main__    command-line runner: ``python -m tickerpulse <job> <tables> <output>``
"""

__version__ = "0.1.0"
