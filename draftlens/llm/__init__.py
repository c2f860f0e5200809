"""Preparation of text and vector corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and one
function ``(spark, data_dir)`` that applies it to a whole stored table:

* ``sharding``       – shards of near-equal bytes from sampled key ranges
* ``exact_dedup``    – equal texts, found by merging digest runs in rounds
* ``line_dedup``     – similar lines, by MinHash over character shingles
* ``simhash``        – near copies by fingerprints searched in BK-trees
* ``vector_dedup``   – near-equal embeddings by cross-polytope hashing
* ``quality``        – a document quality classifier on random-indexing vectors
* ``language``       – language identification by dictionary compression
* ``mixing``         – word-exact mixtures of sources by target weights
* ``chunked_bpe``    – BPE encoding that reuses content-defined chunks
* ``web_archive``    – dictionary-compressed WARC archives with revisits
* ``main_text``      – the article of a web page, by a recurrent labeller of its blocks
* ``vector_codes``   – embeddings as four-byte codes of refined codebooks
* ``resampling``     – documents drawn toward the word distribution of a target
"""
