"""Tests for distributing the package to executors."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import MagicMock

from millwright import shipping


def test_concurrent_jobs_ship_package_once(monkeypatch):
    spark = MagicMock()
    spark.sparkContext.addPyFile.side_effect = lambda _: time.sleep(0.2)
    monkeypatch.setattr(shipping, "lasting_folder", MagicMock())
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(shipping.ship_package, [spark] * 3))
    assert spark.sparkContext.addPyFile.call_count == 1
