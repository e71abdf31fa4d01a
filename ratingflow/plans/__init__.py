"""Ready-made jobs over a folder of the job's tables.

Each function takes a session and the folder holding the tables (see
:mod:`ratingflow.sources.tables`) and returns a lazy DataFrame.
"""
