"""The stored lakehouse over a folder of raw tables.

A lake keeps every silver and gold table under one folder:

``silver/txn_checked``       every landed transaction with ``_rejected`` / ``_rejection_reasons``,
                             written once, partitioned by ``_rejected``: the ``_rejected=false``
                             part is the silver transactions table, so checking costs one pass;
``silver/customer_checked``  the same for customer extracts (and ``account_checked``), with the
                             accepted and quarantined counts per extract in ``*_quality_counts``;
``silver/customer_history``  type-2 history of the customer register (and ``account_history``);
``silver/quarantine/<raw>``  rejected rows with reasons (no folder when none fail);
``gold/fact``                the enriched transaction fact (plus ``file_name``/``landed_at``
                             lineage columns);
``gold/customer_features``   per-customer features.

Each table is built when it is first read, together with those it is made from, so a report on the
customer register never touches the transactions.  Later readers start from the stored Parquet, with
pushdown and pruning.  A lake is reused for the same raw folder and settings within the session.
"""

from __future__ import annotations

import json
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import load_rules
from ..schemas import (
    ACCOUNT_KEY,
    ACCOUNT_TRACKED,
    CUSTOMER_KEY,
    CUSTOMER_TRACKED,
    FACT_COLUMNS,
    REASONS,
    REJECTED,
)
from ..session import new_work_dir, use_lake_conventions
from ..sources import fs
from ..sources.tables import overwrite_table
from . import gold, silver

PROCESSED_AT = "2025-01-01T00:00:00+00:00"
# Short names of the checked raw tables, as used for their stored tables.
SHORT = {"txn_landing": "txn", "customer_extracts": "customer", "account_extracts": "account"}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table ``<name>.parquet`` of the source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


_lakes: dict[tuple, "Lake"] = {}
_lock = threading.Lock()


class Lake:
    """The stored silver and gold tables of one raw folder, built as they are needed."""

    def __init__(self, spark: SparkSession, root: str, source_dir: str, processed_at=PROCESSED_AT, inputs: str = ""):
        self.spark = spark
        self.root = root
        self.source_dir = source_dir
        self.processed_at = processed_at
        self.inputs = inputs
        self._builders = {
            "txn_landing": self._build_transactions,
            "customer_extracts": lambda: self._build_register("customer_extracts", CUSTOMER_KEY, CUSTOMER_TRACKED),
            "account_extracts": lambda: self._build_register("account_extracts", ACCOUNT_KEY, ACCOUNT_TRACKED),
            "fact": self._build_fact,
            "customer_features": self._build_features,
        }
        self._locks = {stage: threading.Lock() for stage in self._builders}
        self._ready: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, processed_at=PROCESSED_AT, lake_dir: str | None = None) -> "Lake":
        """The lake of a raw folder; nothing is built yet.

        ``lake_dir`` names where the tables go; by default a new folder under the shared work
        folder.  Tables already in ``lake_dir`` are used if they were built from the same files with the
        same settings; a lake of other inputs is refused."""
        use_lake_conventions(spark)
        source_dir = source_dir.rstrip("/")
        inputs = _inputs(spark, source_dir, processed_at)
        key = (spark.sparkContext.applicationId, source_dir, str(processed_at), lake_dir)
        with _lock:
            lake = _lakes.get(key)
            if lake is None or lake.inputs != inputs:
                lake = cls(spark, lake_dir or new_work_dir(spark, "lake"), source_dir, processed_at, inputs)
                built_from = fs.read_text(spark, lake.path("_INPUTS"))
                if built_from is None:
                    fs.write_text(spark, lake.path("_INPUTS"), inputs)
                elif built_from != inputs:
                    raise ValueError(f"{lake_dir} holds a lake built from other inputs: name another folder")
                _lakes[key] = lake
            return lake

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- building ----------------------------------------------------------------------------
    def build(self, *stages: str) -> None:
        """Build the tables of the named stages (default: all) that the lake does not hold yet.

        A stage counts as built once its marker is written, which happens last; one that failed
        halfway starts again and replaces what it left."""
        for stage in stages or self._builders:
            with self._locks[stage]:
                if stage in self._ready:
                    continue
                marker = self.path("_built", stage)
                if not fs.exists(self.spark, marker):
                    self._builders[stage]()
                    fs.write_text(self.spark, marker, "")
                self._ready.add(stage)

    def _validated(self, raw_name: str) -> DataFrame:
        """Check a raw table, write the result once (split by ``_rejected``) and return it as stored."""
        checked = silver.validated(self.raw(raw_name), load_rules(self.raw("quality_rules"), raw_name))
        overwrite_table(checked, self.path("silver", f"{SHORT[raw_name]}_checked"), partition_by=[REJECTED])
        return self._checked(raw_name)

    def _quarantine(self, raw_name: str, rejects: DataFrame) -> None:
        if not rejects.isEmpty():
            overwrite_table(rejects, self.path("silver", "quarantine", raw_name))

    def _build_transactions(self) -> None:
        self._quarantine("txn_landing", silver.rejected(self._validated("txn_landing")))

    def _build_register(self, raw_name: str, key: str, tracked: list[str]) -> None:
        short, checked = SHORT[raw_name], self._validated(raw_name)
        per_batch = checked.groupBy("batch_id").agg(
            F.count_if(~F.col(REJECTED)).alias("accepted"), F.count_if(F.col(REJECTED)).alias("quarantined")
        )
        overwrite_table(per_batch, self.path("silver", f"{short}_quality_counts"))
        history, conflicts = silver.history_from_extracts(checked, key, tracked)
        overwrite_table(history, self.path("silver", f"{short}_history"))
        self._quarantine(raw_name, silver.rejected(checked).unionByName(conflicts))

    def _build_fact(self) -> None:
        # The three silver stages are independent: submitted together, their jobs share the cluster.
        with ThreadPoolExecutor(max_workers=len(SHORT)) as pool:
            list(pool.map(self.build, SHORT))
        fact = gold.transaction_fact(
            self.silver_txns(), self.customer_history(), self.account_history(), ["file_name", "landed_at"]
        )
        overwrite_table(fact, self.path("gold", "fact"))

    def _build_features(self) -> None:
        overwrite_table(gold.customer_features(self.fact(), self.processed_at), self.path("gold", "customer_features"))

    # -- reading -----------------------------------------------------------------------------
    def _stored(self, stage: str, *parts: str) -> DataFrame:
        self.build(stage)
        return self.spark.read.parquet(self.path(*parts))

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def _checked(self, raw_name: str) -> DataFrame:
        raw = self.raw(raw_name)
        path, cols = self.path("silver", f"{SHORT[raw_name]}_checked"), raw.columns
        if not any(name.startswith(f"{REJECTED}=") for name in fs.list_names(self.spark, path)):
            none = F.lit(None).cast("array<string>").alias(REASONS)
            return raw.limit(0).select(*cols, F.lit(False).alias(REJECTED), none)
        df = self.spark.read.parquet(path)
        # Partition values are read back as text; the folder names are true/false.
        return df.select(*cols, (F.col(REJECTED) == F.lit("true")).alias(REJECTED), REASONS)

    def checked(self, raw_name: str) -> DataFrame:
        """Checked rows of a raw table in its column order, then ``_rejected``, reasons."""
        self.build(raw_name)
        return self._checked(raw_name)

    def silver_txns(self) -> DataFrame:
        """Valid transactions: the ``_rejected=false`` part of the checked table."""
        self.build("txn_landing")
        path = self.path("silver", "txn_checked", f"{REJECTED}=false")
        if not fs.exists(self.spark, path):
            return self.raw("txn_landing").limit(0)
        return self.spark.read.parquet(path).select(*self.raw("txn_landing").columns)

    def customer_history(self) -> DataFrame:
        return self._stored("customer_extracts", "silver", "customer_history")

    def account_history(self) -> DataFrame:
        return self._stored("account_extracts", "silver", "account_history")

    def fact_with_lineage(self) -> DataFrame:
        return self._stored("fact", "gold", "fact")

    def fact(self) -> DataFrame:
        return self.fact_with_lineage().select(*FACT_COLUMNS)

    def features(self) -> DataFrame:
        return self._stored("customer_features", "gold", "customer_features")

    def quality_counts(self, raw_name: str) -> DataFrame:
        """Accepted and quarantined rows per extract (registers only)."""
        return self._stored(raw_name, "silver", f"{SHORT[raw_name]}_quality_counts")

    def quarantine(self, raw_name: str) -> DataFrame | None:
        """Rejected rows of a raw table with their reasons; None if there are none."""
        self.build(raw_name)
        path = self.path("silver", "quarantine", raw_name)
        return self.spark.read.parquet(path) if fs.exists(self.spark, path) else None


def _inputs(spark: SparkSession, source_dir: str, processed_at) -> str:
    """What a lake is built from: the raw tables' files and the processing time."""
    files = {name: fs.fingerprint(spark, f"{source_dir}/{name}.parquet") for name in (*SHORT, "quality_rules")}
    return json.dumps([source_dir, str(processed_at), files])
