"""Parcel analytics against a brute-force reading of the same events."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from feedforge.plans import parcels


def instant(text, zone=ZoneInfo("Europe/Paris")):
    """The scan-time rule, written out with the standard library."""
    import re

    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?", text or "")
    if m:
        wall = m.group(1)
    else:
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?", text or "")
        if not m:
            return None
        wall = f"{m.group(3)}-{m.group(2)}-{m.group(1)}T{m.group(4)}:00"
    z = m.groups()[-1]
    try:
        local = datetime.fromisoformat(wall)
    except ValueError:
        return None
    if z:
        off = timezone.utc if z == "Z" else timezone(timedelta(hours=int(z[:3]), minutes=int(z[0] + z[4:])))
        return local.replace(tzinfo=off).astimezone(timezone.utc).replace(tzinfo=None)
    return local.replace(tzinfo=zone).astimezone(timezone.utc).replace(tzinfo=None)


def test_latest_status_and_transitions(spark, sf001):
    rows = parcels.stream_tracking_rows(spark, sf001).unionByName(parcels.file_tracking_rows(spark, sf001)).distinct().collect()
    by = defaultdict(list)
    for r in rows:
        if r.consignmentNumber is not None:
            by[r.consignmentNumber].append(r)
    want_latest, want_pairs = {}, Counter()
    for c, evs in by.items():
        timed = []
        for e in evs:
            t = instant(e.trackingStatusOccurred)
            if t is not None:
                status = e.trackingStatus.strip().lower() if e.trackingStatus is not None else None
                timed.append((t, e.trackingCode or "", e.trackingCode is not None, status or "", status is not None, e))
        if not timed:
            continue
        key = lambda x: (x[0], x[2], x[1], x[4], x[3])  # nulls sort first
        best = max(timed, key=key)
        want_latest[c] = (best[3] if best[4] else None, best[1] if best[2] else None, best[0], len(evs))
        ordered = sorted(timed, key=key)
        for a, b in zip(ordered, ordered[1:]):
            want_pairs[(a[3] if a[4] else None, b[3] if b[4] else None)] += 1
    got = {r.consignment: (r.status, r.code, r.occurred, r.events) for r in parcels.tracking_latest_status(spark, sf001).collect()}
    assert got == want_latest
    got_pairs = Counter({(r.from_status, r.to_status): r.transitions for r in parcels.tracking_status_transitions(spark, sf001).collect()})
    assert got_pairs == want_pairs


def test_dwell_times(spark, sf001):
    rows = parcels.stream_tracking_rows(spark, sf001).unionByName(parcels.file_tracking_rows(spark, sf001)).distinct().collect()
    by = defaultdict(list)
    for r in rows:
        t = instant(r.trackingStatusOccurred)
        if r.consignmentNumber is not None and t is not None:
            status = r.trackingStatus.strip().lower() if r.trackingStatus is not None else None
            by[r.consignmentNumber].append(((t, r.trackingCode is not None, r.trackingCode or "", status is not None, status or ""), status, t))
    stays = defaultdict(list)
    for c, evs in by.items():
        evs.sort(key=lambda x: x[0])
        for (_, s, t0), (_, _, t1) in zip(evs, evs[1:]):
            stays[s].append(((t1 - t0).total_seconds() / 3600, c))
    got = {r.status: r for r in parcels.tracking_dwell_times(spark, sf001).collect()}
    assert set(got) == set(stays)
    for s, v in stays.items():
        hs = sorted(h for h, _ in v)
        assert got[s].stays == len(v) and got[s].consignments == len({c for _, c in v})
        assert abs(got[s].mean_hours - sum(hs) / len(hs)) < 1e-6
        assert got[s].p50_hours in hs and got[s].p90_hours in hs
