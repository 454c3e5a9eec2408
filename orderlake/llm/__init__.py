"""Preparing text for training language models, at corpus scale.

Each module holds one operator over a table of documents: removing exact and
near copies and repeated passages, finding personal data, judging quality and
language, scoring with a language model, tokenizing and packing. An operator
takes a DataFrame and returns one; ``queries`` applies each to a folder of
tables and returns the compact results that reports need.
"""
