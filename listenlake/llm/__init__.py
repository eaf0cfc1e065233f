"""Operators that turn web pages, documents and embeddings into training data for language models.

Each operator takes and returns a DataFrame. Input columns pass through unless an output column has the same
name. `queries` runs each operator on a directory of tables. The rest of the library doesn't depend on this package.
"""
