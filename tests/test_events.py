"""User-event jobs against plain-Python statements of their rules."""

import json

import pytest

from tests import reference as R
from tidemark.plans.events import event_attrs_extract
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_attrs_extract(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    got = {r.event_id: (r.agent, r.ip, r.retry, r.has_trace) for r in event_attrs_extract(spark, folder).collect()}
    want = {}
    for r in read_table(spark, folder, "user_events").select("event_id", "attrs").collect():
        a = r.attrs
        try:
            parsed, ok = (json.loads(a), True) if a is not None else (None, False)
        except ValueError:
            parsed, ok = None, False
        trace = (isinstance(parsed, dict) and "trace" in parsed) if ok else None
        want[r.event_id] = (R.field_string(a, "agent"), R.field_string(a, "ip"), R.json_integer(a, "retry"), trace)
    assert got == want
