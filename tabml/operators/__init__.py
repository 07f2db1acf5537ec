"""DataFrame operators of the churn model: cleaning, encoding, fitting, drift and scoring."""
