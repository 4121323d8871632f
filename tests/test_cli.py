"""The command-line entry runs a job with keyword parameters."""

import contextlib
import io
import os
import tempfile

from spantide.__main__ import main


def test_cli_shows_and_writes(spark, sf01):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        main(["explore.list_traces", sf01, "limit=3", "--show", "5"])
    shown = buffer.getvalue()
    assert "position" in shown and shown.count("\n|") >= 4
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stats")
    main(["dashboard.service_stats", sf01, "--write", out])
    assert spark.read.parquet(out).count() > 0
