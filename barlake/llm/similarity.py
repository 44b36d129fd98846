"""Configuration for the Jaccard similarity join."""

from typing import NamedTuple


class SimilarityConfig(NamedTuple):
    """Match criteria and search parameters for the Jaccard join.

    ``recall`` is the target probability of finding *all* links of a document. More ``trees`` reach that target with
    longer prefixes. The last two fields tune performance and never reduce recall: a trie node or shingle is a hot key
    if it occurs in more than ``crowded_above`` documents, and ``block_shingles`` sets the size of the blocks that a
    task compares.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    trees: int = 32
    crowded_above: int = 32
    block_shingles: int = 262_144
