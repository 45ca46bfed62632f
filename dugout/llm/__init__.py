"""Preparation of text corpora for language-model training: filtering, de-duplication, tokenising.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a corpus and ``corpus_pipeline.py`` chains them.
"""
