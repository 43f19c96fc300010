"""The command line lists jobs and runs one over a tables folder."""

from __future__ import annotations

import os
import tempfile

from trendlake.__main__ import main
from trendlake.plans import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)
