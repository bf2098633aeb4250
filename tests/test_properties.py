"""Flag repair, daily visitors and bounces against plain Python models on generated logs."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martflow.operators import logs as lg
from martflow.operators import visitors as vs

DAY = 86_400_000

# Each generated event: (device, ts in ms, is entry page, claims new device).
EVENT = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3 * DAY // 1000).map(lambda s: s * 1000 // 7),
                  st.booleans(), st.booleans())


def lines_df(spark, events):
    rows = []
    for i, (mid, ts, entry, claim) in enumerate(events):
        page = {"page_id": "p"} if entry else {"page_id": "p", "last_page_id": "q"}
        rows.append((i + 1, json.dumps({"common": {"mid": mid, "is_new": "1" if claim else "0"}, "page": page, "ts": ts})))
    return spark.createDataFrame(rows, "seq bigint, line string")


def model(events):
    order = sorted(range(len(events)), key=lambda i: (events[i][1], i + 1))
    claimed, flags = set(), {}
    for i in order:
        mid, _, _, claim = events[i]
        flags[i + 1] = "1" if claim and mid not in claimed else "0"
        if claim:
            claimed.add(mid)
    first_of_day = {}
    for i in order:
        mid, ts, entry, _ = events[i]
        if entry:
            first_of_day.setdefault((mid, ts // DAY), i + 1)
    bounces = set()
    for i, (mid, ts, entry, _) in enumerate(events):
        if entry and not any(m == mid and not e and ts <= t < ts + 10_000 for m, t, e, _ in events):
            bounces.add(i + 1)
    return flags, set(first_of_day.values()), bounces


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=25))
def test_operators_match_the_model(spark, events):
    flags, visitors, bounce_seqs = model(events)
    pages = lg.page_log(lg.repair_new_flag(lg.good_lines(lg.parse_lines(lines_df(spark, events)))))
    assert {r.seq: r.is_new for r in pages.collect()} == flags
    assert {r.seq for r in vs.unique_visitors(pages).collect()} == visitors
    assert {r.seq for r in vs.bounces(pages).collect()} == bounce_seqs
