"""Click-through-rate analytics on Spark.

DataFrame-in, DataFrame-out operators for impression logs: typing and
preparation, time features, hashed categoricals, keyed sampling and
splitting, class balance, weighted logistic models, exact ROC AUC, scoring,
run logs, hyperparameter search and leaderboards, plus batch and streaming
jobs built from them. Everything runs on Spark SQL and MLlib.
"""

__version__ = "0.1.0"
