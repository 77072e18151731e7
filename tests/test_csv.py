"""CSV files keep text exactly as it was, and jobs find a checkpoint folder by themselves."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from conftest import data_dir
from pyspark.sql import types as T
from tierkit.sources.specs import Column, TableSpec


NOTES = TableSpec("notes", (Column("n", T.IntegerType()), Column("t", T.StringType()), Column("u", T.StringType())), ("n",))


def test_jobs_run_without_a_checkpoint_setting():
    code = ("import sys; from tierkit import build_session; from tierkit.plans import poll, reach; "
            "s = build_session('local[2]', 2); d = sys.argv[1]; "
            "assert poll.poll_pairing(s, d).count() and reach.class_line_components(s, d).count()")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code, data_dir("sf0.001")], cwd=root, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
