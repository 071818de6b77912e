"""Preparing text corpora for language-model training.

One module per job: tokenizer encoding and counts, mixing sources, chat
formatting, toxicity scores, quality rules, near-copy joins, exact vector
search, WARC archives and line deduplication. Each module holds the general
operator and a ``run_<name>(spark, tables_dir)`` entry point over a folder of
tables. ``corpus_pipeline.py`` at the top of the repository chains them.
"""
