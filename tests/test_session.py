"""A plain local session, with no settings but the library's own, runs a price job."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from quantweave.plans import catalog
from quantweave.session import get_session

spark = get_session("local[2]", 2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", catalog.daily_prices(spark, FOLDER).count(), catalog.risk_report(spark, FOLDER).count())
"""


def test_a_session_without_a_configuration_folder_runs_jobs(data_dir, tmp_path):
    script = tmp_path / "job.py"
    script.write_text(f"FOLDER = {str(data_dir / 'sf0.001')!r}\n{SCRIPT}")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).resolve().parent.parent)}
    done = subprocess.run([sys.executable, str(script)], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert all(int(n) > 0 for n in done.stdout.split("rows ")[1].split())
