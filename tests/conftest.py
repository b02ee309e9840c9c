import os

import pytest

from marginlens.session import build_session, ensure_checkpoint_dir

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    """Folder of one copy of the raw tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="marginlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("marginlens.output.dir", str(tmp_path_factory.mktemp("output")))
    yield session
    session.stop()
