import random

import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(1)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
