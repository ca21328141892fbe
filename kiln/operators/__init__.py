"""DataFrame-in, DataFrame-out operators: relational steps, statistics, splits,
feature encoders, MLlib model fitting, metrics, image and token-sequence
tables."""
