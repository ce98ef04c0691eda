"""Models trained on the customer metrics.

A model with a cutoff date uses only rows up to that date for training and scoring. Later rows are used solely to
compute the outcome column, which is returned alongside the predictions for evaluation.
"""
