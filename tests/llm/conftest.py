import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_desk) -> str:
    return sample_desk


@pytest.fixture(scope="session")
def larger_corpus(larger_desk) -> str:
    return larger_desk
