import pytest

from tests.llm.samples import read_table_rows


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(folder) -> list[tuple]:
    return read_table_rows(folder, "documents", "doc_id", "text")
