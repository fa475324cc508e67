"""Operators that prepare a text corpus for training a language model.

Each module contains one DataFrame operator or a helper shared by several operators.
``queries`` applies the operators to the tables in a data folder. The rest of the library does
not depend on this package.
"""
