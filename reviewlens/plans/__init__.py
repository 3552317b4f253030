"""Query-level jobs.  Each function takes a session and the folder holding the
review tables (one Parquet file per table) and returns a DataFrame.

The modules group the jobs by stage: ``text_jobs`` (cleaning, chunking,
tokens, lemmas, length profiles), ``prepare_jobs`` (columns, labels, votes,
dates, scaling, splits), ``feature_jobs`` (vocabulary, sequences, TF-IDF,
vectors, images), ``scoring_jobs`` (chunk votes, metrics, language-model
replies, training logs), ``ingest_jobs`` (review tree, CSV, stored tables),
``model_jobs`` (training and reuse) and ``stream_jobs`` (chat streams).
"""
