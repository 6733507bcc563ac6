"""Operators that turn a corpus of texts, pages and conversations into training data.

* ``quality``: rules that reject junk, cheapest rejection first;
* ``toxicity``: a lexicon that survives misspelling, scored in context;
* ``simhash``: near-duplicate groups of documents by fingerprint distance;
* ``decontamination``: benchmark passages found in, and cut from, training texts;
* ``bpe``: byte-pair encoding and decoding;
* ``token_files``: token ids as random-access files of equal-length sequences;
* ``token_counts``: exact token totals for every context limit;
* ``sharding``: shards of nearly equal bytes from sampled splitters;
* ``chat``: maximal conversations rendered for training;
* ``spelling``: frequent words grouped with their one-letter misspellings;
* ``personal_data``: identifiers, and words that reveal them, found and generalised;
* ``vector_codes``: vectors compressed to one byte for each part;
* ``warc``: "not modified" captures resolved to the response they stand for.

``jobs`` applies each to a folder of tables. Operators take DataFrames, read only the
columns they are given by name, and keep other columns out of their way.
"""
