"""Preparation of large text corpora for language-model training.

Each module is one operation on a DataFrame of documents: language
identification, exact and near de-duplication, removal of repeated passages,
benchmark decontamination, personal-data surrogates, licence scans, URL rules,
byte-pair encoding and token files.  ``queries`` applies them to a folder of
tables.
"""
