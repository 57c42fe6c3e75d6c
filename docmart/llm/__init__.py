"""Operators that turn crawled documents into language-model training data.

Each module holds one operator with a general interface (columns or DataFrames in, DataFrame out);
``docmart.llm.queries`` applies them with production settings to a folder of corpus tables.
Nothing else in the library depends on this subpackage.
"""
