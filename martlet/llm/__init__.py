"""Corpus preparation for language-model training: filter, deduplicate, clean, count, pack and shard.

Operators take and return DataFrames. ``martlet.llm.jobs`` applies each of
them to the tables of a folder.
"""
