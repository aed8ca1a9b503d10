import os

import pytest
import sentencepiece

from pushback.llm.vocabulary import read_model


@pytest.fixture(scope="session")
def library() -> sentencepiece.SentencePieceProcessor:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())
