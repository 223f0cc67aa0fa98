"""Small statistical models for imputation and forecasting.

All are fitted on grouped counts using exact sums, so results are reproducible on any cluster.
"""
