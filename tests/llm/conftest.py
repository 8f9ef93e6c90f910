import pickle
import subprocess
import sys
from collections.abc import Iterator

import pytest
from pyspark.serializers import CloudPickleSerializer

UNPICKLE_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
for shipped in pickle.load(sys.stdin.buffer):
    pickle.loads(shipped)
"""


@pytest.fixture(autouse=True, scope="module")
def executors_lack_the_package() -> Iterator[None]:
    """Verify that everything a test module serializes for executors can be unpickled without the package installed."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            CloudPickleSerializer,
            "dumps",
            lambda *args: payloads.append(original_dumps(*args)) or payloads[-1],
        )
        yield
    worker = subprocess.run(
        [sys.executable, "-I", "-c", UNPICKLE_SCRIPT],
        input=pickle.dumps(payloads),
        capture_output=True,
    )
    assert worker.returncode == 0, worker.stderr.decode()
