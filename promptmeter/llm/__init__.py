"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a DataFrame of documents or pages;
``queries`` applies them to whole tables. Nothing outside this subpackage
imports it.
"""
