import pytest

from marginlens.llm.storage import Scratch


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")
