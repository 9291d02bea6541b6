"""Operators that prepare text for training language models.

Each module holds one operator: it takes DataFrames and returns DataFrames, so
the operators can be chained or used alone. Nothing else in the library
imports this subpackage."""
