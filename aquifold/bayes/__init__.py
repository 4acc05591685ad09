"""Discrete Bayesian networks over integer columns: scoring, structure search, fitting and exact inference."""
