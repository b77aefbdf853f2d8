import pytest

from tests.support import NO_BROADCAST_CONFIG, create_isolated_session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with broadcast joins disabled, to simulate results too large to broadcast."""
    return create_isolated_session(spark, NO_BROADCAST_CONFIG)
