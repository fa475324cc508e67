import subprocess
import sys

from casewright.llm.batches import broadcast_model
from casewright.llm.vantage_tree import HammingMetric


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(spark, HammingMetric(mask=0b110, reach=1))
    script = f"""if True:
        import pickle, sys
        sys.modules["casewright"] = None
        print(pickle.load(open({broadcast._path!r}, "rb")).distances(0, 7))
    """
    assert (
        subprocess.check_output([sys.executable, "-c", script], cwd=tmp_path) == b"2\n"
    )
