"""Operators that prepare text, vectors and web pages as training data.

Each module holds one operator with a general interface; ``jobs`` applies them to
the landed tables with production parameters.
"""
