"""Forecaster training and evaluation. Spark partitions the work and aggregates results; tasks do the numerical work."""
