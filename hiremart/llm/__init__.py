"""Operators for preparing language-model training text, each a Spark job.

Nothing else in the library imports this subpackage.
"""
