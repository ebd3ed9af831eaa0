"""Preparing text corpora for language-model training.

Each module is one operator on a table of documents or web pages: language
identification, quality rules, exact and near duplicates, repeated passages,
mixing, packing, token counts, main-text extraction and URL filtering.
``jobs`` applies them to the tables of a folder.
"""
