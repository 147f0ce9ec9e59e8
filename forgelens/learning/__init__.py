"""Machine learning jobs that train on historical data and score later records.

Known outcomes are returned alongside the predictions, so every result also serves as a holdout
evaluation.
"""
