"""Operators that turn a crawled corpus into training data.

Every module holds one operator with a general interface and, at its end, the
job that runs it over a folder of tables.
"""
