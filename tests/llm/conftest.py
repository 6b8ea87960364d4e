import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starmart.llm.bpe import DEFAULT_VOCABULARY, WordBpe
from tests.support import setting


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def vocabulary():
    return WordBpe()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span batch boundaries."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield
