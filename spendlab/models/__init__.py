"""Regression models of log payment: fitting, scoring, validation and explanation.

Codes are one-hot encoded into thousands of indicators. Fitting exploits this sparsity by using
Spark aggregations whose per-row cost is independent of the number of codes.
"""
