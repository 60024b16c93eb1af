from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir: str) -> str:
    """A data directory with 200 documents, small enough for the brute-force reference implementations."""
    return str(Path(sample_dir).with_name("sf0.001"))
