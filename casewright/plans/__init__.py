"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that publish files also take ``out_dir``; see :mod:`casewright.sources.releases`.
"""
