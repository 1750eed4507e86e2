"""The medallion layers of one landing root, built lazily as DataFrames.

``Layers(spark, root)`` reads the landing tables of ``root`` and exposes the
bronze, silver (standardized, valid, quarantine, undecided), linkage,
candidate and golden tables as plans.  Nothing runs until an action; each
table is a projection or join of the ones below it, so Catalyst prunes
columns and pushes filters down to the landing scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.operators import bronze as B
from custodian.operators import quality as Q
from custodian.operators import standardize as S
from custodian.operators.linkage import customers_linkage_full
from custodian.operators.survivorship import DEFAULT_POLICY, customer_candidates, golden_record
from custodian.session import run_folder
from custodian.sources.landing import read_landing

LINEAGE = {
    "crm": ("source_file", "line_no", "landed_at"),
    "marketing": ("source_file", "line_no", "landed_at"),
    "support": ("source_file", "line_no", "landed_at"),
    "billing": ("source_file", "landed_at"),
}


def parse_landing(feed: str, landing: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Bronze rows of one feed's landing records (batch or stream)."""
    if feed == "crm":
        return B.bronze_crm(landing, keep)
    if feed == "support":
        return B.bronze_support(landing, keep)
    if feed == "marketing":
        return B.bronze_marketing(landing, keep)
    if feed == "billing":
        return B.bronze_billing(landing, tuple(k for k in keep if k != "dt"))
    raise ValueError(f"unknown feed {feed!r}")


def standardize_landing(feed: str, landing: DataFrame, as_of=None,
                        lineage: bool = False) -> DataFrame:
    """Standardized rows of landing records; with ``lineage`` the landing
    bookkeeping columns are carried after the silver columns."""
    carry = LINEAGE[feed] if lineage else ()
    keep = ("dt", *carry) if feed != "billing" else carry
    return S.STANDARDIZERS[feed](parse_landing(feed, landing, keep), as_of, carry)


class Layers:
    """Lazy medallion tables of one landing root.

    With ``materialize=True`` each standardized table is written once as
    Parquet below a fresh folder of the checkpoint root the first time it is
    used, and every later use scans that copy.  Jobs that read a silver table
    several times (the linkage reads each valid table in several join
    branches) then parse the landing text once instead of once per branch,
    and their lineage starts at the written table.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, policy=None,
                 materialize: bool = False):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.policy = policy or DEFAULT_POLICY
        self.materialize = materialize
        self._written: dict[str, DataFrame] = {}
        self._folder: str | None = None

    def landing(self, feed: str) -> DataFrame:
        """The feed's landing records, in the splits of their files."""
        return read_landing(self.spark, self.root, feed)

    def bronze(self, feed: str, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
        return parse_landing(feed, self.landing(feed), keep)

    def bronze_table(self, feed: str) -> DataFrame:
        """Bronze rows with exactly the bronze table's columns."""
        return B.stamp_ingestion(self.bronze(feed), "date", self.as_of)

    def std(self, feed: str, lineage: bool = False) -> DataFrame:
        if not self.materialize or lineage:
            return standardize_landing(feed, self.landing(feed), self.as_of, lineage)
        if feed not in self._written:
            if self._folder is None:
                self._folder = run_folder(self.spark, "silver")
            path = f"{self._folder}/std_{feed}"
            standardize_landing(feed, self.landing(feed), self.as_of).write.parquet(path)
            self._written[feed] = self.spark.read.parquet(path)
        return self._written[feed]

    def valid(self, feed: str) -> DataFrame:
        return Q.valid_rows(self.std(feed), feed)

    def quarantine(self, feed: str) -> DataFrame:
        return Q.quarantine_rows(self.std(feed), feed)

    def undecided(self, feed: str) -> DataFrame:
        return Q.undecided_rows(self.std(feed), feed)

    def linkage(self) -> DataFrame:
        return customers_linkage_full(self.valid("crm"), self.valid("billing"),
                                      self.valid("support"), self.valid("marketing"), self.as_of)

    def candidates(self) -> DataFrame:
        return customer_candidates(self.valid("crm"), self.valid("billing"),
                                   self.valid("support"), self.valid("marketing"))

    def golden(self) -> DataFrame:
        return golden_record(self.candidates(), "customer_unique_id", self.policy)
