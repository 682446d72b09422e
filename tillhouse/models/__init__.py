"""Predictive models for customers, payments and products.

Models that take a cutoff train only on earlier data and return the actual outcomes alongside their
predictions, so every run is also a backtest on held-out data.
"""
