"""Tests that task code is pickled by value, so workers don't need the package installed."""

import subprocess
import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle

from gridcrest.operators import boosting


def run_without_the_package(task) -> None:
    script = "import pickle, sys; sys.modules['gridcrest'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), check=True
    )


def test_build_histograms_runs_without_package_installed():
    targets = boosting._Targets((1.0, 1.0), 1.0, [], True)
    block = boosting._Block(0, np.zeros((1, 9), np.uint8), np.zeros(9))
    run_without_the_package(
        partial(boosting._build_histograms, targets, (1, 3), [], [0], [block])
    )
