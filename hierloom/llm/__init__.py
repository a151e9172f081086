"""Preparation of text for training language models: filters, near-duplicate search, packing and formats.

Every operator takes DataFrames and column names and returns a DataFrame with
fixed columns, so extra columns of its input never clash with its own. Null
texts count as empty texts unless an operator says otherwise.
"""
