"""Predefined pipelines that take a SparkSession and a dataset folder and return a DataFrame.

Each plan applies operators, jobs or streams to the tables of a `feedtide.sources.dataset.Dataset`.
Plans that write use a new scratch store and read their result back from it, so the input is never
modified. ``sql/`` contains independent reference queries used to test most plans.
"""
