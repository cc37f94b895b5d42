import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the corpus directory at a scale factor small enough for brute-force checks."""
    return str(data_root / "sf0.01")
