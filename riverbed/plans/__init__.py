"""Modelled tables and job plans, each a composition of DataFrame operators.

Functions named after a table take and return DataFrames; functions ending in
``_job`` take ``(spark, root)``, read the input tables from ``root`` and return
the job's result DataFrame.
"""
