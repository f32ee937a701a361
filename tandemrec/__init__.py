"""tandemrec: a two-stage recommender built as Spark DataFrame jobs.

Raw rating or impression tables go in; labelled time splits, user and item
features, popularity and item-to-item candidates, ranking sets, MLlib rankers,
offline metrics, served top-k lists and feedback logs come out. Every operator
is a function from DataFrames to DataFrames; the stage jobs in
``tandemrec.plans`` compose them and store their tables.
"""

__version__ = "0.1.0"
