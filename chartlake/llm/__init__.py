"""Operators for preparing language-model training text at scale.

Each module holds one operator over a table of documents (``doc_id, text,
lang, source, n_chars``) or web pages (``page_id, url, html``) or vectors (``vec_id, embedding, label``):

* :mod:`toxicity`        document scores learned from document labels, with the offending sentences
* :mod:`byte_bpe`        byte-level BPE token ids and their decoding
* :mod:`decontaminate`   documents that contain benchmark items
* :mod:`jaccard_join`    groups of documents linked by shingle overlap
* :mod:`fingerprints`    sketches that recover the paragraphs two versions differ in
* :mod:`word_pieces`     greedy word-piece token counts
* :mod:`secret_scan`     credentials in texts
* :mod:`language_id`     document language
* :mod:`warc`            web archives: writing, normalising and reading
* :mod:`url_rules`       URL allow and block rules
* :mod:`hard_negatives`  rows of other labels that score almost as high as a positive
* :mod:`license_scan`    licences that texts are under
* :mod:`fill_in_middle`  fill-in-the-middle samples

:mod:`queries` applies them to whole tables.
"""
