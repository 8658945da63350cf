"""The milestone fold against a plain-Python fold over random journals (made up for the test)."""

import datetime as dt
import random
import re

from tests import builders as B
from trackfold.operators.milestones import milestone_rollup, select_milestones

STATUSES = ["delivered", "Delivered", "delivery_update", "out_for_delivery", "Out_For_Delivery",
            "OUT_FOR_DELIVERY", "received", "Received", "RECEIVED", "error", "Error", "undelivered_attempted",
            "pickup_out_for_pickup", "PICKUP_Out_For_Pickup", "expected", "Expected", "sent", None]
HUBS = ["MOTHER_HUB", "DELIVERY_HUB", "BULK_HUB", "PICKUP_CENTER", None]
TYPES = ["forward", "approved_rto", "unapproved_rto", "rvp", None]
SOURCES = ["MP_NON_FBF_SELLER", "mp_non_fbf_seller", "WAREHOUSE", None]
VENDORS = [200, 207, 300, None]


def _random_journal(seed: int, entities: int = 25, rows: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    out = []
    for _ in range(rows):
        env = base + dt.timedelta(seconds=rng.randrange(0, 30 * 86400), microseconds=rng.randrange(0, 10**6))
        payload = None if rng.random() < 0.1 else env - dt.timedelta(microseconds=rng.randrange(0, 5 * 10**6))
        out.append({
            "entityid": f"E{rng.randrange(entities):03d}", "updatedat": env,
            "data": {"status": rng.choice(STATUSES), "shipment_type": rng.choice(TYPES),
                     "vendor_id": rng.choice(VENDORS), "updated_at": payload,
                     "current_address": {"id": 1, "type": rng.choice(HUBS)},
                     "source_address": {"id": 2, "type": rng.choice(SOURCES), "pincode": "1"}},
        })
    out += rng.sample(out, 40)  # replays
    rng.shuffle(out)
    return out


def _fold(rows):
    def lower(s):
        return s.lower() if s is not None else None

    def trunc(t):
        return t.replace(microsecond=0) if t is not None else None

    res = {}
    for r in rows:
        e, d = r["entityid"], r["data"]
        st, hub, env, pay = d["status"], d["current_address"]["type"], r["updatedat"], d["updated_at"]
        m = res.setdefault(e, {"delivered_time": None, "first_ofd_time": None, "fsd_number_of_ofd_attempts": 0,
                               "first_mh_tc_receive_time": None, "last_mh_tc_receive_time": None,
                               "tpl_first_ofd_time": None, "out_for_pickup_attempts": 0,
                               "rto_create_time": None})

        def lo(k, v):
            if v is not None and (m[k] is None or v < m[k]):
                m[k] = v

        def hi(k, v):
            if v is not None and (m[k] is None or v > m[k]):
                m[k] = v

        if lower(st) in ("delivered", "delivery_update"):
            lo("delivered_time", trunc(pay))
        if lower(st) == "out_for_delivery":
            lo("first_ofd_time", env)
        if st in ("Out_For_Delivery", "out_for_delivery"):
            m["fsd_number_of_ofd_attempts"] += 1
        if st in ("Received", "Undelivered_Not_Attended", "Error") and hub == "MOTHER_HUB":
            lo("first_mh_tc_receive_time", env)
        if lower(st) in ("received", "undelivered_not_attended", "error") and hub == "MOTHER_HUB":
            hi("last_mh_tc_receive_time", env)
        if lower(st) == "undelivered_attempted" and d["vendor_id"] is not None and d["vendor_id"] not in (200, 207):
            lo("tpl_first_ofd_time", pay)
        src = d["source_address"]["type"]
        # LIKE '%NON_FBF%': case-sensitive, and the underscore matches any one character
        if st == "pickup_out_for_pickup" and src is not None and re.search("NON.FBF", src):
            m["out_for_pickup_attempts"] += 1
        if d["shipment_type"] is not None and d["shipment_type"].endswith("rto"):
            lo("rto_create_time", env)
    return res


NAMES = ["delivered_time", "first_ofd_time", "fsd_number_of_ofd_attempts", "first_mh_tc_receive_time",
         "last_mh_tc_receive_time", "tpl_first_ofd_time", "out_for_pickup_attempts", "rto_create_time"]


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None else None


def test_fold_matches_python_on_random_journals(spark):
    for seed in (1, 2, 3):
        rows = _random_journal(seed)
        want = _fold(rows)
        got = milestone_rollup(B.table(spark, "shipment_journal", rows), select_milestones(NAMES)).collect()
        assert {r.shipment_id for r in got} == set(want)
        for r in got:
            for name in NAMES:
                w = want[r.shipment_id][name]
                w = _naive(w) if isinstance(w, dt.datetime) else w
                assert r[name] == w, (seed, r.shipment_id, name)
