"""Test that broadcast models load on executors without the package installed."""

import subprocess
import sys

import numpy as np

from addressflow.llm.batches import share
from addressflow.llm.huffman import CanonicalCode


def test_broadcast_model_unpickles_without_package(spark, tmp_path):
    broadcast = share(spark, CanonicalCode(np.array([1, 1]), block_size=7))
    load_code = (
        f"import pickle; print(pickle.load(open({broadcast._path!r}, 'rb')).block_size)"
    )
    script = f"import sys; sys.modules['addressflow'] = None; {load_code}"
    assert (
        subprocess.check_output([sys.executable, "-c", script], cwd=tmp_path).strip()
        == b"7"
    )
