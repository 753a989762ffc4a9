"""Regression models that predict prevalence from its drivers.

The data is scanned a fixed number of times, regardless of the number of models, folds and trees:
the linear model needs only moments, and the tree models only sums over a grid of feature bins.
"""
