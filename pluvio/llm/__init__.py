"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (or pages) and returns a
DataFrame; nothing else in the library depends on this subpackage. The
functions in ``jobs`` bind the operators to a folder of tables with
production parameters, and ``corpus_pipeline.py`` chains them.

* ``sharding``      - consistent placement of documents on shards
* ``fingerprints``  - locality-sensitive digests of whole texts
* ``packing``       - fixed-length training sequences with little padding
* ``extraction``    - main text of HTML pages, learnt per host
* ``repetition``    - quality rules on repeated passages inside a text
* ``simhash``       - near-duplicate groups of SimHash fingerprints
* ``byte_bpe``      - byte-level BPE encoding and decoding
* ``language``      - a byte convolutional language classifier
* ``line_dedup``    - removal of passages that occur in earlier documents
* ``toxicity``      - toxicity scores from the nearest labelled examples
* ``chat_format``   - conversations as training text with attachments and a loss mask
* ``periodic_runs`` - passages that repeat the same words over and over
* ``conversation_repair`` - cheapest edits that mend the order of turns
"""
