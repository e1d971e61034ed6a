"""Preparation of text corpora for language-model training, as Spark jobs.

Token counts, sharding, toxicity scores, exact vector search, source mixing, language-model
scores, exact and near de-duplication, removal of repeated passages, sequence packing, alignment of
tokenizers, spelling variants and archive fixity. Every operator takes DataFrames; :mod:`wearline.llm.queries` applies each to the tables of a folder.
"""
