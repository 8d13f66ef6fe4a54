"""gamestream: batch and streaming analytics over live chess game feeds on Spark.

The library follows games shown on tv channels until they finish, routes flat
game records to two topics, ingests them into search-index tables, trains a
winner model on labelled games and computes dashboard statistics.  Every job is
a DataFrame plan over tables or streams; paths are always arguments.
"""

__version__ = "0.1.0"
