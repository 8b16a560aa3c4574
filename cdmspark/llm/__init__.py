"""Operators for preparing language-model training data at scale.

Each module holds one operator with a general DataFrame interface; ``jobs`` holds one function
per published result. Nothing outside this package imports it.
"""
