"""tabml: churn-model data jobs on Spark DataFrames.

The library cleans customer extracts, encodes them into feature vectors,
fits and evaluates a logistic regression, measures drift with the
Population Stability Index and scores requests in batch or as a stream.
Every function takes and returns DataFrames; the caller owns the session.
"""

__version__ = "0.1.0"
