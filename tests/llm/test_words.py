import numpy as np
import pyarrow as pa
import pytest

from barlake.llm.words import split_words


def poison_free_memory():
    """Fill Arrow buffers with deliberately invalid UTF-8 and free them, so later allocations reuse that memory."""
    buffers = [pa.allocate_buffer(64) for _ in range(5000)]
    for buffer in buffers:
        np.frombuffer(buffer, np.uint8).fill(0xFF)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
@pytest.mark.parametrize(
    "texts",
    [["A b "], ["a", " \n\t"], ["a\u2003", ""]],
    ids=["space", "blank", "wide_space"],
)
def test_split_words_ignores_trailing_whitespace_in_last_text(texts, kind):
    expected = [text.lower().split() for text in texts]
    for _ in range(20):
        poison_free_memory()
        words = split_words(pa.array(texts, kind))
        assert words.vocabulary.take(words.codes).to_pylist() == [
            word for text_words in expected for word in text_words
        ]
        assert words.counts.tolist() == [len(text_words) for text_words in expected]
