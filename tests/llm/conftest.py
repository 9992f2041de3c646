import os

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Rows made up for the tests: nulls, empty, tiny, repeated, very long and unusual texts."""
    words = " ".join(f"word{i % 977}" for i in range(20_000))
    return [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (3, "the QUICK brown fox jumps over the lazy dog near the river bank today"),
        (4, None), (5, ""), (6, " \t\n "), (7, "one two"), (8, "One  two"),
        (9, words), (10, words + " and a different end"),
        (11, "x" * 70_000), (12, " " * 5_000 + "don't" + "\n" * 300 + "we'll 123"),
        (13, "Straße über Ärger, naïve café 日本語 𝒳 ́"), (14, "\x00 \x0b\x1f ok \x85 fine"),
        (None, "a row without an id that is long enough for shingles"),
    ]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
