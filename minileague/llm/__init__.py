"""Operators that prepare text for language-model training.

Each module holds one operator over tables of documents, pages or
conversations; ``queries`` applies them to stored tables. Nothing outside this
subpackage depends on it.
"""
