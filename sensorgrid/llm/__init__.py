"""Preparation of text corpora for language-model training.

Each module holds one job over tables of documents, web pages or chat turns:
finding secrets, sharding, perplexity scoring, near and exact duplicates,
similar word shingles, quality rules, web archives, source mixing, sequence
packing, chat formatting, token alignment and whitened embeddings.  ``queries`` runs each job over a folder of tables.
"""
