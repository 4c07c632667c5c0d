"""Fixtures shared by all tests."""

import pytest

from tests.odd_feeds import generate_edge_case_feeds
from tests.support import get_sample_data_dir, create_local_session, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))
