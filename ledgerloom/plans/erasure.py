"""Personal data of customers who closed their account, erased from every stored version.

Tables are never changed in place.  The rewritten tables are stored in full and released together; only then do the
copies without erasure go.  So a stop at any time leaves either the old tables or the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import trim_spaces
from ledgerloom.operators.skew import hot_key_values, salted_join
from ledgerloom.operators.versions import latest_customer_versions
from ledgerloom.sources.publish import TableStore

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone")
ORDER_FIELDS = ("shipping_address",)
CLOSED = "closed"


def closed_customers(raw_customers: DataFrame) -> DataFrame:
    """``customer_id`` of those whose newest version has the status 'closed', in any case."""
    newest = latest_customer_versions(raw_customers)
    return newest.where(F.lower(trim_spaces("status")) == CLOSED).select("customer_id")


def without_fields(rows: DataFrame, customers: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``fields`` set to NULL where ``customer_id`` is one of ``customers``, which are unique."""
    erased = customers.select("customer_id", F.lit(True).alias("erased"))
    known = rows.where("customer_id IS NOT NULL")
    joined = salted_join(known, erased, "customer_id", hot_key_values(known, "customer_id"), how="left")
    kept = {field: F.when(F.col("erased").isNull(), F.col(field)) for field in fields}
    return joined.withColumns(kept).select(*rows.columns).union(rows.where("customer_id IS NULL"))


class ErasableTables:
    """Stored raw tables whose older copies can be removed, as far as this object wrote them."""

    def __init__(self, spark: SparkSession, root: str):
        self.store, self.written = TableStore(spark, root), []

    def publish(self, tables: dict[str, DataFrame]) -> None:
        self.written += self.store.publish(tables).values()

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    def remove_older_copies(self) -> None:
        """Deletes the folders that this object wrote and readers no longer use."""
        current = set(self.store.current_paths().values())
        spark = self.store.spark
        for folder in [folder for folder in self.written if folder not in current]:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.remove(folder)


def erase_closed_customers(tables: ErasableTables) -> None:
    """Rewrites ``raw_customers`` and ``raw_orders`` without the personal data of closed accounts.

    All other rows and columns stay as they are, repeats included, and a second run changes nothing.
    """
    customers, orders = tables.read("raw_customers"), tables.read("raw_orders")
    closed = closed_customers(customers)
    tables.publish(
        {
            "raw_customers": without_fields(customers, closed, CUSTOMER_FIELDS),
            "raw_orders": without_fields(orders, closed, ORDER_FIELDS),
        }
    )
    tables.remove_older_copies()
