"""The package reaches Python workers once, whoever asks for it."""

import time
from multiprocessing.pool import ThreadPool
from types import SimpleNamespace

from fusionframe.session import ship_package


def test_jobs_that_start_together_ship_the_package_once():
    shipped = []

    def add(path):
        time.sleep(0.2)
        shipped.append(path)

    session = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made up for this test", addPyFile=add))
    with ThreadPool(4) as pool:
        pool.map(ship_package, [session] * 4, chunksize=1)
    assert len(shipped) == 1
