"""Operators that prepare web text as language-model training data.

Nothing else in the library imports this subpackage.
"""
