"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface and the job
that applies it to a data folder:

* ``vector_search``     nearest neighbours by cross-polytope hashing
* ``pieces``            SentencePiece encoding and decoding
* ``licences``          licence notices found by word-bigram Dice similarity
* ``sharding``          consistent-hash ring with bounded loads
* ``shingle_join``      n-gram Jaccard join with PartEnum signatures
* ``toxicity``          class-conditional Kneser-Ney language models
* ``vector_dedup``      near-duplicate vectors by spherical-cap filters
* ``line_dedup``        lines repeated across documents, as keep bitmaps
* ``url_filter``        URL rules and gradient-boosted trees on lexical features
* ``mixing``            exact source mixing with a hypergeometric splitting tree
* ``periodic_runs``     stretches of text that repeat themselves
* ``token_files``       token ids in compact binary files
* ``token_alignment``   which tokens of two tokenizers stand for the same text
"""
