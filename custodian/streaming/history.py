"""Type-2 contact history, kept up to date as CRM files land.

The history of every contact that a micro-batch touches is built again from all its
standardized rows and merged into the history table.  A late file therefore re-opens
and re-closes the intervals of its contacts, and running a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from custodian.operators import history as H
from custodian.streaming import update as U
from custodian.streaming.tables import merge_rows, read_merged

HISTORY_SCHEMA = T.StructType([
    T.StructField("contact_id", T.StringType()), T.StructField("account_id", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in H.CONTACT_ATTRS if c != "account_id"],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])


def contact_history_scd2(spark: SparkSession, root: str, wh: U.Warehouse, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    name, table = U.STD_TABLES["crm"], f"{base}/history"
    U.update_bronze(spark, root, wh, "crm")
    U.update_std(spark, root, wh, "crm")

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("contact_id").filter("contact_id IS NOT NULL").distinct().checkpoint()
        rows = U.read_silver(spark, root, wh, "crm", name).join(touched, "contact_id", "left_semi")
        merge_rows(spark, table, HISTORY_SCHEMA, "contact_id", touched, H.contact_history_scd2(H.contact_versions(rows)))

    query = (U.silver_stream(spark, root, wh, "crm", name, max_files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_merged(spark, table, HISTORY_SCHEMA, "contact_id")
