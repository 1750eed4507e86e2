import datetime as dt
import random

from pyspark.sql import functions as F

from custodian.operators import linkage as LK
from custodian.operators import survivorship as SV
from custodian.operators.joins import full_outer_join
from custodian.plans.layers import Layers
from tests.helpers import BILLING_STD, CRM_STD, MARKETING_STD, SUPPORT_STD, frame

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _case_tables(spark):
    crm, bil, sup, mkt = [], [], [], []

    def c(acc, email, n):
        crm.append({"account_id": acc, "contact_id": f"{acc}-{n}", "email": email,
                    "phone": "+1", "country_code": "US"})

    def b(acc, email, n):
        bil.append({"account_id": acc, "invoice_id": f"{acc}-B-{n}", "email": email,
                    "phone": "+1", "country_code": "US"})

    def s(acc, email, n):
        sup.append({"account_id": acc, "ticket_id": f"{acc}-{n}", "requester_email": email,
                    "ticket_text": "t"})

    def m(acc, email, n):
        mkt.append({"lead_id": f"{acc}-L{n}", "email": email, "country_code": "US"})

    for n in (1, 2):
        c(1, "a@x", n), b(1, "a@x", n), s(1, "a@x", n), m(1, "a@x", n)
    b(2, "b@x", 1), b(2, "b@x", 2), s(2, "b@x", 1), m(2, "b@x", 1)
    c(3, "shared@x", 1), b(3, "c@x", 1), m(3, "c@x", 1)
    s(4, "D@X", 1), m(4, "d@x", 1)
    c(5, "e@x", 1), m(5, "e@x", 1)
    c(6, "e@x", 1)
    c(7, "f@x", 1)
    c(8, "g@x", 1), s(8, "g@x", 1)
    c(9, "h@x", 1), s(9, "h@x", 1), m(9, "h@x", 1)
    return (frame(spark, CRM_STD, crm), frame(spark, BILLING_STD, bil),
            frame(spark, SUPPORT_STD, sup), frame(spark, MARKETING_STD, mkt))


def test_linkage_cases(spark):
    crm, bil, sup, mkt = _case_tables(spark)
    link = LK.customers_linkage_full(crm, bil, sup, mkt)
    assert len(link.columns) == 47
    assert link.count() == 28
    assert link.select("customer_unique_id").distinct().count() == 11
    mix = {(r["sources"]): r["rows"] for r in LK.linkage_source_mix(crm, bil, sup, mkt).collect()}
    assert mix == {"CBSM": 16, "BM": 2, "SM": 1, "CB": 1, "M": 2, "S": 1, "CM": 2, "C": 1,
                   "CS": 1, "CSM": 1}
    ids2 = {r[0] for r in link.filter(F.col("billing_account_id") == 2)
            .select("customer_unique_id").collect()}
    assert ids2 == {"2"}
    assert link.filter(F.col("customer_unique_id").isNull()).count() == 0


def test_candidate_ids_equal_linkage_ids(spark):
    crm, bil, sup, mkt = _case_tables(spark)
    link = LK.customers_linkage_full(crm, bil, sup, mkt)
    cand = SV.customer_candidates(crm, bil, sup, mkt)
    ids_link = {r[0] for r in link.select("customer_unique_id").distinct().collect()}
    ids_cand = {r[0] for r in cand.select("customer_unique_id").distinct().collect()}
    assert ids_link == ids_cand
    walk = {tuple(r) for r in LK.customer_id_crosswalk(crm, bil, sup, mkt).collect()}
    assert walk == {tuple(r) for r in cand.select("source", "record_id", "customer_unique_id").collect()}
    gold = SV.golden_record(cand)
    assert gold.count() == 11


def test_linkage_reports_equal_a_count_over_the_linkage(spark, small_root):
    layers = Layers(spark, small_root, materialize=True)
    landed = [layers.valid(f) for f in ("crm", "billing", "support", "marketing")]
    columns = ["crm_account_id", "crm_contact_id", "billing_account_id", "billing_invoice_id",
               "support_account_id", "support_ticket_id", "marketing_lead_id", "marketing_email",
               "customer_unique_id"]
    for tables in (_case_tables(spark), landed):
        mix, walk, reached = {}, set(), {}
        for r in LK.customers_linkage_full(*tables).select(columns).collect():
            ids = {"crm": r["crm_contact_id"], "billing": r["billing_invoice_id"],
                   "support": r["support_ticket_id"], "marketing": r["marketing_lead_id"]}
            present = {"C": r["crm_account_id"], "B": r["billing_account_id"],
                       "S": r["support_ticket_id"], "M": r["marketing_lead_id"]}
            mix.setdefault("".join(k for k, v in present.items() if v is not None), []).append(
                r["customer_unique_id"])
            walk |= {(s, i, r["customer_unique_id"]) for s, i in ids.items() if i is not None}
            accounts = (r["crm_account_id"], r["billing_account_id"], r["support_account_id"])
            if ids["marketing"] is not None and any(a is not None for a in accounts):
                hit = reached.setdefault(r["marketing_email"], (set(), set()))
                hit[0].add(r["customer_unique_id"]), hit[1].add(ids["marketing"])
        assert {r["sources"]: (r["rows"], r["customer_ids"]) for r in
                LK.linkage_source_mix(*tables).collect()} == {k: (len(v), len(set(v))) for k, v in mix.items()}
        found = [tuple(r) for r in LK.customer_id_crosswalk(*tables).collect()]
        assert len(found) == len(walk) and set(found) == walk
        assert {r["marketing_email"]: (r["accounts"], r["customer_ids"], r["lead_ids"]) for r in
                LK.lead_account_matches(*tables).collect()} == {
                    e: (len(a), sorted(a), len(leads)) for e, (a, leads) in reached.items()}


def test_full_outer_join_equals_native(spark):
    rnd = random.Random(7)
    left = [(rnd.choice([None, 1, 2, 3, 3, 3, 4]), i) for i in range(60)]
    right = [(rnd.choice([None, 2, 3, 5, 5]), i) for i in range(40)]
    lt = spark.createDataFrame(left, "lk int, lv int")
    rt = spark.createDataFrame(right, "rk int, rv int")
    ours = full_outer_join(lt, rt, F.col("lk"), F.col("rk"))
    native = lt.join(rt, lt.lk == rt.rk, "full").select("lk", "lv", "rk", "rv")
    assert ours.exceptAll(native).count() == 0 and native.exceptAll(ours).count() == 0


def _gold(spark, rows):
    schema = ("customer_unique_id string, source string, record_id string, record_time timestamp, "
              "email string, phone string, first_name string, last_name string, updated_at timestamp")
    full = [("1", r.get("source", "crm"), "r", r.get("t"), r.get("email"), r.get("phone"),
             r.get("first_name"), None, r.get("updated_at")) for r in rows]
    return SV.golden_record(spark.createDataFrame(full, schema)).first()


def test_survivorship_cases(spark):
    d1, d2 = T0, T0 + dt.timedelta(days=1)
    assert _gold(spark, [{"source": "crm", "email": "a@x", "t": d1},
                         {"source": "support", "email": "b@x", "t": d2}])["email"] == "b@x"
    assert _gold(spark, [{"source": "crm", "email": "a@x", "t": d1},
                         {"source": "support", "email": "b@x", "t": d1}])["email"] == "a@x"
    assert _gold(spark, [{"phone": "5550100", "t": d2}, {"phone": "+15550100", "t": d1}])["phone"] == "+15550100"
    assert _gold(spark, [{"phone": "111", "t": d1}, {"phone": "222", "t": d1}])["phone"] == "222"
    assert _gold(spark, [{"source": "crm", "first_name": "Ana", "t": d1},
                         {"source": "billing", "first_name": "anna", "t": d2}])["first_name"] == "Ana"
    assert _gold(spark, [{"source": "crm", "first_name": None, "t": d2},
                         {"source": "billing", "first_name": "anna", "t": d1}])["first_name"] == "anna"
    none = _gold(spark, [{"source": "crm", "t": d1}])
    assert none["email"] is None and none["phone"] is None and none["updated_at"] is None
    assert _gold(spark, [{"email": "a@x", "t": None}, {"email": "b@x", "t": d1}])["email"] == "b@x"


def test_golden_ignores_duplicates_and_order(spark):
    rows = [{"source": "crm", "email": "a@x", "t": T0, "phone": "+1"},
            {"source": "support", "email": "b@x", "t": T0 + dt.timedelta(hours=1)}]
    once = _gold(spark, rows)
    twice = _gold(spark, list(reversed(rows + rows)))
    assert once == twice


def test_left_outer_join_equals_native(spark):
    from custodian.operators.joins import left_outer_join
    rnd = random.Random(11)
    left = [(rnd.choice([None, 1, 2, 3, 3, 3]), i) for i in range(50)]
    right = [(rnd.choice([None, 3, 3, 3, 4]), i) for i in range(30)]
    lt = spark.createDataFrame(left, "lk int, lv int")
    rt = spark.createDataFrame(right, "rk int, rv int")
    ours = left_outer_join(lt, rt, F.col("lk"), F.col("rk"))
    native = lt.join(rt, lt.lk == rt.rk, "left").select("lk", "lv", "rk", "rv")
    assert ours.exceptAll(native).count() == 0 and native.exceptAll(ours).count() == 0
