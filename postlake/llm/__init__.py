"""Corpus preparation for language-model training, as Spark jobs.

Scoring (toxicity, quality), duplicate removal (near copies, shared passages),
mixing, tokenizing, fingerprints, archives and vector search. Operators take
DataFrames and return DataFrames; ``queries`` binds them to a folder of tables.
Nothing outside this package imports it.
"""
