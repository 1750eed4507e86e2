import json

from pyspark.sql import functions as F

from custodian.operators import bronze as B
from custodian.operators import quality as Q
from custodian.operators import standardize as S
from tests.helpers import lines

BASE = {"account_id": "100001", "contact": {"contact_id": "100001-1", "first_name": "ANA",
        "last_name": "Ito", "email": "A@X", "phone_primary": "+15550100000"},
        "updated_at": "2025-01-20T10:00:00.000Z", "country_code": "US",
        "addr_line1": " 1 Main St", "city": "Springfield", "postal": "00013"}


def _crm(spark, changes):
    out = []
    for i, change in enumerate(changes):
        row = json.loads(json.dumps(BASE))
        for path, value in change.items():
            target = row
            *head, last = path.split(".")
            for h in head:
                target = target[h]
            if value is None:
                target.pop(last, None)
            else:
                target[last] = value
        row["contact"]["contact_id"] = f"100001-{i}"
        out.append(("f.json", json.dumps(row)))
    std = S.std_crm_contacts(B.bronze_crm(lines(spark, "crm", out)))
    status = {r["contact_id"]: r["s"] for r in
              std.select("contact_id", Q.rule_status("crm").alias("s")).collect()}
    return [status[f"100001-{i}"] for i in range(len(changes))], std


def test_crm_rule_cases(spark):
    cases = [
        {}, {"account_id": None}, {"contact.email": None}, {"contact.phone_primary": None},
        {"account_id": "abc"}, {"country_code": "XX"}, {"country_code": "xx"},
        {"country_code": None}, {"country_code": None, "contact.email": None},
        {"contact.phone_primary": "+1-555-abc-0000"}, {"contact.phone_primary": "???"},
        {"contact.phone_primary": ""}, {"contact.email": ""},
    ]
    got, _ = _crm(spark, cases)
    assert got == ["valid", "quarantine", "quarantine", "quarantine", "quarantine", "quarantine",
                   "valid", "undecided", "quarantine", "quarantine", "valid", "valid", "valid"]


def test_crm_values(spark):
    _, std = _crm(spark, [{"contact.primary_phone": "+19990000000"}])
    row = std.first()
    assert row["email"] == "a@x" and row["first_name"] == "ANA" and row["postal_code"] == "00013"
    assert row["phone"] == "+15550100000"  # phone_primary wins
    assert row["address"] == " 1 main st" and row["city"] == "springfield"


def test_renamed_phone_fallback_and_missing_field(spark):
    _, std = _crm(spark, [{"contact.phone_primary": None, "contact.primary_phone": "+12"}])
    assert std.first()["phone"] == "+12"
    df = spark.createDataFrame([("1", ("c", "+1"))],
                               "account_id string, contact struct<contact_id:string,primary_phone:string>")
    assert df.select(S.merge_renamed(df, ["contact.phone_primary", "contact.primary_phone"])).first()[0] == "+1"


def test_split_covers_input(spark):
    _, std = _crm(spark, [{}, {"country_code": None}, {"country_code": "XX"}, {}])
    parts = Q.split_by_rules(std, Q.feed_rules("crm"))
    together = parts["valid"].unionByName(parts["quarantine"]).unionByName(parts["undecided"])
    assert together.drop("ingestion_date").exceptAll(std.drop("ingestion_date")).count() == 0
    assert together.count() == std.count() == 4


def test_rescue_and_corrupt(spark):
    rows = [("a.json", json.dumps({**BASE, "preferred_language": "de", "consent": {"email": True}})),
            ("a.json", json.dumps({**BASE, "updated_at": "n/a", "postal": 13})),
            ("a.json", '{"account_id":"1","contact":{"contact_id":"1-1"'),
            ("a.json", json.dumps({**BASE, "contact": {**BASE["contact"], "nick": "x"}}))]
    bronze = B.bronze_crm(lines(spark, "crm", rows)).collect()
    assert bronze[0]["_rescued"] == {"preferred_language": "de", "consent": '{"email":true}'}
    assert bronze[1]["_rescued"] == {"updated_at": "n/a"} and bronze[1]["updated_at"] is None
    assert bronze[1]["postal"] == "13"
    assert bronze[2]["_corrupt_record"].startswith('{"account_id"') and bronze[2]["account_id"] is None
    assert bronze[3]["_rescued"] == {"contact.nick": "x"}
    assert bronze[0]["_corrupt_record"] is None


def test_marketing_header_binding(spark):
    rows = [("jan.csv", "lead_id,email,first_name,last_name,country_code,region,utm_campaign,created_at"),
            ("jan.csv", '1-L,A@X,"Ana, Jr.",Ito,US,EMEA,c1,2025-01-20 10:00:00'),
            ("feb.csv", "lead_key,Email,FirstName,LastName,Country,Region,utm,CreatedDate"),
            ("feb.csv", "2-L,b@x,Bo,Lee,US,amer,c2,2025-02-01T01:00:00.000Z,extra")]
    bronze = B.bronze_marketing(lines(spark, "marketing", rows)).orderBy("dt", "lead_id").collect()
    jan = [r for r in bronze if r["lead_id"] == "1-L"][0]
    assert jan["first_name"] == "Ana, Jr." and jan["_rescued"] is None
    feb = [r for r in bronze if r["lead_id"] is None][0]
    assert feb["_rescued"]["lead_key"] == "2-L" and feb["_rescued"]["_c8"] == "extra"
    std = S.std_marketing(B.bronze_marketing(lines(spark, "marketing", rows)))
    assert std.filter(Q.feed_invalid("marketing")).count() == 1
    repaired = S.std_marketing(B.repaired_marketing_fields(lines(spark, "marketing", rows)))
    assert sorted(r["lead_id"] for r in repaired.collect()) == ["1-L", "2-L"]
    assert repaired.filter(F.col("lead_id") == "1-L").first()["email"] == "a@x"
