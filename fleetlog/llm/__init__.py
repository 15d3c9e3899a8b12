"""Text corpus preprocessing for language model training.

The operators take and return DataFrames:

- ``quality`` and ``url_filter`` evaluate documents and pages, and ``pii`` masks personal data.
- ``line_dedup``, ``substring_dedup`` and ``jaccard_join`` deduplicate from fine to coarse grain.
- ``decontamination`` detects benchmark passages, and ``neighbours`` finds similar vectors.
- ``mixing`` resamples to target weights, and ``warc`` writes and reads web archives.
- ``tokenization`` encodes and decodes text, and ``alignment`` aligns tokens across two tokenizers.
- ``hard_negatives`` mines training triples from labelled vectors.

``recipes`` defines their production settings, and ``queries`` runs them on a directory of tables.
The remaining modules implement the processing that each task runs on its slice of the data.
"""
