"""Operators that turn a raw text corpus into training data for language models.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Other columns may have any name and are
never read unless an operator documents otherwise.

Row-level operators (language, licences, quality, toxicity, URLs) return one row per input row, even for null or
duplicate ids. Cross-document operators (decontamination, line dedup, the Jaccard join, packing, token files,
alignment, sanitisation) require a unique key and apply `corpus.deduplicate_documents` first. The divergence audit
ignores ids and counts every row.
"""
