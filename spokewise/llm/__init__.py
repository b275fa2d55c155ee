"""Operators that turn crawled text into training data.

Each module holds one operator, its general interface and a job that applies it to the
tables in a folder. Nothing else in the library depends on this subpackage.
"""
