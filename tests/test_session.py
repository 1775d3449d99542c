"""The scratch folder of a session without any settings of its own."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from runlens.plans.common import stage
from runlens.session import checkpoint_root, local_session
spark = local_session(cores=1)
assert stage(spark, spark.range(3), "numbers").count() == 3
assert checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_local_session_without_configuration(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", SCRIPT], env=env, check=True, timeout=300)
