"""Shared fixtures for the tokenizers and the generated corpus."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetlens.llm.tokenizing import resolve_tokenizer_path


class ReferenceTokenizer:
    """Loads a tokenizer file and encodes whole texts to reference ids with the tokenizers library."""

    def __init__(self, name: str):
        self.path = resolve_tokenizer_path(name)
        self.tokenizer = Tokenizer.from_file(self.path)

    def __call__(self, text: str | None) -> list[int]:
        return self.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def corpus(generated) -> str:
    """Return the directory of the generated 1,000-document corpus."""
    return str(generated / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> dict[int, dict]:
    """Return the corpus documents with their labels, keyed by id in ascending order."""
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    }
    rows = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row | labels.get(row["doc_id"], {}) for row in rows}
