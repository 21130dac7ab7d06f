import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [str(ROOT), os.environ.get("PYTHONPATH", "")] if p)
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from trailvec.config import build_session

    out = tmp_path_factory.mktemp("trailvec-out")
    ckpt = tmp_path_factory.mktemp("trailvec-ckpt")
    session = build_session("local[*]", 8, extra={
        "spark.trailvec.outputDir": str(out),
        "spark.checkpoint.dir": str(ckpt),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(ckpt))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
