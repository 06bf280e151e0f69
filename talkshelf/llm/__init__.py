"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents or web pages:
``language_id``, ``exact_dedup``, ``near_dedup``, ``corpus_mix``,
``piece_codec``, ``token_counts``, ``quality_rules``, ``quality_classifier``,
``url_filter``, ``archives``, ``order_minhash``, ``lexical_search`` and
``fill_in_middle``. The operators take DataFrames; the ``*_job``
functions beside them take a session and a folder of tables.
"""
