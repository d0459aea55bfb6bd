"""Preparation of text corpora for training language models: language
identification, exact and near de-duplication, quality and licence scans,
source mixing, sharding, tokenising, token files and scoring.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to a stored table with production parameters.  A document is a
row with an id and a text, named ``doc_id`` and ``text`` unless told
otherwise; other columns pass through.
"""
