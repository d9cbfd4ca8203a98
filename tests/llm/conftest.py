import os
from functools import cache

import pytest
import tokenizers


@pytest.fixture(scope="session")
def corpus_dir(shop_dir):
    """Sample corpus with 1,000 labelled documents and some web pages."""
    return shop_dir


@pytest.fixture(scope="session")
def large_corpus_dir(large_shop_dir):
    """Sample corpus with enough labelled documents to evaluate a classifier."""
    return large_shop_dir


@pytest.fixture(scope="session")
def library_tokenizer():
    """Cached loader that builds a reference tokenizer from a vocabulary file with the ``tokenizers`` library."""
    return cache(
        lambda name: tokenizers.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], name)
        )
    )
