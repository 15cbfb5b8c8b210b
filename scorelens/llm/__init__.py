"""Preparation of text corpora for language-model training.

Every module holds one operator on DataFrames; `queries` applies each of them
to a whole table of a data folder.  The tables are `documents` (doc_id, text,
lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding).
"""
