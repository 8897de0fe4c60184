"""Preparation of text corpora for training language models.

Most modules are one operator on DataFrames each; none is imported by the rest of the library:

* ``quality``: a document quality score learnt from labels, as SQL-ready rules;
* ``line_dedup``: removes recurring line templates across documents;
* ``near_dedup``: SimHash fingerprints and their near-duplicate groups;
* ``decontamination``: finds evaluation passages inside documents;
* ``packing``: lays tokenised documents out in fixed-length training sequences;
* ``hilbert``: orders and shards rows along a space-filling curve;
* ``chat``: renders conversations with a reversible template and a loss mask;
* ``html_text``: main text of web pages;
* ``secret_scan``: finds credentials once per distinct content;
* ``version_sketch``: compares document versions by small set sketches;
* ``filter_audit``: what each of several filters removes, in every order;
* ``vector_dedup``: near-duplicate groups of embedding vectors;
* ``ranked_search``: the best documents for short query texts.

``common_keys`` and ``links`` are what several of them share: joins that a few very common keys
don't slow down, and the groups that links connect.
"""
