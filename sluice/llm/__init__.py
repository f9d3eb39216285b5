"""Operators that turn a raw text corpus into packed training sequences.

Each module holds one operator as a plain function from DataFrames to DataFrames, and
``queries`` binds them to the named tables of a folder:

- ``exact_dedup``: a persistent digest index that keeps one row per distinct text.
- ``near_dedup``: groups of texts that differ by few words.
- ``vector_dedup``: groups of embedding vectors that point the same way.
- ``url_filter``: URL rules, and trust spread over links for hosts without a rule.
- ``secrets``: credentials in texts, by pattern and by local entropy.
- ``quality``: boosted trees that score a text from its character statistics.
- ``token_counts``, ``packing``: token counts and fixed-length training sequences.
- ``pieces``: exact piece ids of a merge-type model, and the text they decode to.
- ``runs``: stretches of words that repeat periodically, found and collapsed.
- ``conversations``: the cheapest repair of damaged chat transcripts.
- ``mixing``: how often each document is taken so that sources meet target weights.
- ``sharding``: stable placement of documents on a tree of regions, racks and shards.

Input columns are picked by name and every operator returns its own columns, so further
columns of the input never clash with them.
"""
