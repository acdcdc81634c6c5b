import io
import re
from contextlib import redirect_stdout

import pytest

from skyledger.plans import climate, downloads, ingest

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_archive_entries_are_parsed_once(spark, tables_root):
    plan = physical_plan(ingest.validated_rows(spark, f"{tables_root}/sf0.001"))
    parsing = [part.split()[1] for part in re.split(r"\n(?=\(\d+\) )", plan) if part.startswith("(") and "from_json" in part]
    assert parsing == ["Project"]  # which evaluates a repeated expression once


def test_typing_code_is_small_enough_to_be_compiled(spark, tables_root):
    buf = io.StringIO()
    with redirect_stdout(buf):
        ingest.validated_rows(spark, f"{tables_root}/sf0.001").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", buf.getvalue())]
    assert sizes and max(sizes) < 8000


def test_archive_scans_read_only_needed_columns(spark, tables_root):
    plan = physical_plan(downloads.pending_years(spark, f"{tables_root}/sf0.001"))
    archive_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "entry_key" in line]
    assert archive_scans and all("entry_json" not in line for line in archive_scans)


def test_anomaly_windows_share_one_exchange(spark, tables_root):
    plan = physical_plan(climate.flags(spark, f"{tables_root}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1
