"""Operators that prepare text collections for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the
``documents`` table with production settings.
"""
