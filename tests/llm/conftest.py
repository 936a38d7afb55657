import pytest

from dealscope.session import shared_dir


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark):
    """Checkpoint folder for the iterative operators."""
    return shared_dir(spark)
