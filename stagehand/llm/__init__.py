"""Operators that turn a raw text corpus into training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``queries`` applies them to a
folder of tables. Operators take the columns they name and ignore any others.
"""
