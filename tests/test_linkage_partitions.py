"""How the linkage is dealt to tasks, and how lines under a renamed header are rescued."""

from custodian.operators import bronze
from custodian.streaming import update
from tests.helpers import BILLING_STD, CRM_STD, MARKETING_STD, SUPPORT_STD, frame, lines


def test_linkage_is_written_from_small_partitions(spark, tmp_path, monkeypatch):
    before, seen, write = spark.conf.get(update.PARTITION_SIZE), [], update.replace_table
    monkeypatch.setattr(update, "replace_table", lambda *args: seen.append(spark.conf.get(update.PARTITION_SIZE)) or write(*args))
    valid = [frame(spark, CRM_STD, [{"account_id": 1, "contact_id": "1-1", "email": "a"}]),
             frame(spark, BILLING_STD, [{"account_id": 1, "invoice_id": i, "email": "b"} for i in "xy"]),
             frame(spark, SUPPORT_STD, []), frame(spark, MARKETING_STD, [{"lead_id": "l", "email": "a"}])]
    rows = update.replace_linkage(spark, update.Warehouse(str(tmp_path)), valid).collect()
    assert sorted((r.crm_contact_id, r.billing_invoice_id, r.marketing_lead_id) for r in rows) == [("1-1", "x", "l"), ("1-1", "y", "l")]
    assert seen == ["8m"] and spark.conf.get(update.PARTITION_SIZE) == before


def test_lines_under_a_renamed_header_are_rescued_whole(spark):
    rows = bronze.bronze_marketing(lines(spark, "marketing", [
        ("a.csv", "lid,mail,,mail"), ("a.csv", '7,"x,y",,""'), ("a.csv", "8,z"), ("a.csv", "9,a,b,c,d")])).collect()
    assert sorted((r._rescued for r in rows), key=lambda m: m["lid"]) == [
        {"lid": "7", "_c1": "x,y", "_c2": None, "mail": ""}, {"lid": "8", "_c1": "z"},
        {"lid": "9", "_c1": "a", "_c2": "b", "mail": "c", "_c4": "d"}]
    assert all(r.lead_id is None and r.email is None for r in rows)
