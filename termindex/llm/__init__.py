"""Operators that prepare a document corpus for language-model training.

Quality and toxicity scores, near-duplicate and repeated-passage removal,
benchmark decontamination, licence and personal-data scans, source mixing,
exact vector search and token files. Every operator takes and returns
DataFrames; ``queries`` applies them to a folder of tables.
"""
