import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from deedmark.llm.bpe import DEFAULT_VOCABULARY, FOLDER_VARIABLE, BytePairCodec
from deedmark.session import with_setting


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.load()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ[FOLDER_VARIABLE], DEFAULT_VOCABULARY))
    )


@pytest.fixture
def fragmented(spark):
    """Yield a session with shuffle partition coalescing disabled and small Arrow batches."""
    with (
        with_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        yield spark
