"""txnscore: supervised classification of card transactions on Spark.

Reads and validates transaction tables, splits them reproducibly, trains and
scores logistic-regression and tree-ensemble models with MLlib, evaluates
prediction logs, and keeps content fingerprints, model manifests and a run
ledger as ordinary Spark tables.
"""

__version__ = "0.1.0"
