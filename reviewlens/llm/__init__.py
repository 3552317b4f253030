"""Preparation of text corpora for language-model training.

Each module holds one operation on tables of documents, web pages or
conversations: quality rules and a quality classifier, toxicity scores,
near-duplicate groups, benchmark decontamination, tokenization and edit-aware
token counts, main-text extraction, chat formatting, sharding, exact copies,
manifests and filter audits.
:mod:`reviewlens.llm.jobs` applies them to stored tables.

Operators add columns to the rows they get.  A column they add takes the place
of an input column of the same name; all other columns pass through.
"""
