"""Operators for preparing text corpora: filters, near-duplicate groups, token counts,
decontamination, encoding and sharding.

Every operator takes DataFrames and returns a DataFrame; ``quarry.llm.jobs`` applies them
to the tables of a folder.
"""
