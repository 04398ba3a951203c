"""Vehicle totals that are corrected as files land.

Totals count every vehicle once, by its newest record.  When a newer record names another
region, or a file is delivered again without the vehicle, its earlier share must be taken
back.  Three Parquet tables keep what that needs, each with a partition per batch:

``records``     each file's last record of every vehicle, with the file's delivery time;
``deliveries``  which delivery of a path came when, and the batch of the one that it replaces;
                only a path's latest one counts;
``totals``      the totals after the batch.

A batch looks up the vehicles it touches, finds their newest record before and after, and
adds the difference to the previous totals.  It reads no earlier file and only earlier
partitions, so a batch that is replayed writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflat.functions.casts import lenient_int
from docflat.operators.state import newest_per_key
from docflat.plans.catalog import MAKE, RANGE
from docflat.plans.history import vehicle_records
from docflat.sources.documents import parse_documents, valid_documents
from docflat.storage import read_if_present
from docflat.streaming.landing import BatchStream, write_partition

REGION = "Region"
RECORDS = f"path STRING, delivered TIMESTAMP, vehicle_id STRING, export_time BIGINT, pos INT, {REGION} STRING, {MAKE} STRING, reach INT, batch_id BIGINT"
DELIVERIES = "path STRING, delivered TIMESTAMP, replaces BIGINT, batch_id BIGINT"
ORDER = ["export_time", "path", "pos"]
SUMS = ["n_vehicles", "n_known", "range_sum"]
TOTALS = f"{REGION} STRING, {MAKE} STRING, n_vehicles BIGINT, n_known BIGINT, range_sum BIGINT, batch_id BIGINT"


class RegistryTotals(BatchStream):
    """Totals per region and make over a stream of deliveries; state lives under ``state_dir``."""

    def _before(self, name: str, schema: str, batch_id: int) -> DataFrame:
        table = read_if_present(self.spark, f"{self.state_dir}/{name}", schema)
        return self.spark.createDataFrame([], schema) if table is None else table.where(F.col("batch_id") < batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._before("deliveries", DELIVERIES, batch_id)
        latest = earlier.groupBy("path").agg(F.max("delivered").alias("latest"), F.max_by("batch_id", "delivered").alias("replaces"))
        times = batch.groupBy("path").agg(F.max("modified_at").alias("delivered"))
        # A delivery that is no later than the path's latest one changes nothing.
        newer = times.join(latest, "path", "left").where("latest IS NULL OR delivered > latest").select("path", "delivered", "replaces")
        write_partition(newer.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.state_dir}/deliveries", "batch_id")
        newer = self._of("deliveries", DELIVERIES, batch_id)
        if newer.isEmpty():
            return
        files = batch.join(newer.select("path", F.col("delivered").alias("modified_at")), ["path", "modified_at"]).dropDuplicates(["path"])
        recs = vehicle_records(valid_documents(parse_documents(files)), [REGION, MAKE, RANGE], {"delivered": F.col("modified_at")})
        last = recs.groupBy("source_file", "vehicle_id").agg(F.max_by(F.struct("delivered", "export_time", "pos", REGION, MAKE, lenient_int(RANGE).alias("reach")), "pos").alias("r"))
        write_partition(last.select(F.col("source_file").alias("path"), "vehicle_id", "r.*").withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.state_dir}/records", "batch_id")
        totals = self._of("totals", TOTALS, self._last("totals", TOTALS, batch_id)).select(REGION, MAKE, *SUMS)
        summed = totals.unionByName(self.change(batch_id)).groupBy(REGION, MAKE).agg(*(F.sum(c).alias(c) for c in SUMS))
        # Rows without vehicles stay in the table, so that every batch has a partition.
        write_partition(summed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.state_dir}/totals", "batch_id")

    def change(self, batch_id: int) -> DataFrame:
        """What a batch changes in the totals, from the deliveries and records that it stored."""
        known, added = self._before("records", RECORDS, batch_id), self._of("records", RECORDS, batch_id)
        gone = self._of("deliveries", DELIVERIES, batch_id).where("replaces IS NOT NULL").select("path", F.col("replaces").alias("batch_id"))
        # Only the partitions that hold replaced deliveries are searched for them.
        batches = [r[0] for r in gone.select("batch_id").distinct().collect()]
        replaced = known.where(F.col("batch_id").isin(batches)).join(gone, ["path", "batch_id"], "left_semi")
        # As its order comes first, the largest of a vehicle's records is the newest.
        record = F.struct(*ORDER, REGION, MAKE, "reach")
        touched = added.select("vehicle_id", record.alias("new")).unionByName(replaced.select("vehicle_id", record.alias("old")), allowMissingColumns=True)
        touched = touched.groupBy("vehicle_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))

        next_batch = F.lead("batch_id").over(Window.partitionBy("path").orderBy("batch_id"))
        outdated = self._before("deliveries", DELIVERIES, batch_id + 1).select("path", "batch_id", next_batch.alias("next")).where("next IS NOT NULL")
        kept = known.join(touched.select("vehicle_id"), "vehicle_id", "left_semi").join(outdated, ["path", "batch_id"], "left_anti")
        kept = newest_per_key(kept.select("vehicle_id", *ORDER, REGION, MAKE, "reach"), "vehicle_id", ORDER).select("vehicle_id", record.alias("kept"))
        # A kept record counts before and after the batch, unless a replaced or a new one is newer.
        before, after = F.greatest("kept", "old").alias("r"), F.greatest("kept", "new").alias("r")
        shares = F.inline(F.array(F.struct(F.lit(-1).alias("sign"), before), F.struct(F.lit(1).alias("sign"), after)))
        return self._sums(touched.join(kept, "vehicle_id", "full").select(shares).where("r IS NOT NULL").select("sign", "r.*"))

    def _of(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """The partition that a batch wrote."""
        return self._before(name, schema, batch_id + 1).where(F.col("batch_id") == batch_id)

    def _last(self, name: str, schema: str, batch_id: int) -> int:
        """The last batch before this one that wrote to a table, -1 if none did."""
        return self._before(name, schema, batch_id).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]

    @staticmethod
    def _sums(recs: DataFrame) -> DataFrame:
        """What records add to the totals (``sign`` 1), or take from them (-1)."""
        sign, has = F.col("sign"), F.col("reach") > 0
        return recs.groupBy(REGION, MAKE).agg(
            F.sum(sign).alias("n_vehicles"),
            F.sum(F.when(has, sign).otherwise(0)).alias("n_known"),
            F.sum(F.when(has, sign * F.col("reach").cast("bigint")).otherwise(0)).alias("range_sum"),
        )

    def totals(self) -> DataFrame:
        """The totals after the last batch: ``Region, Make, n_vehicles, n_known, mean_range``."""
        end = 2**62
        now = self._of("totals", TOTALS, self._last("totals", TOTALS, end)).where("n_vehicles > 0")
        return now.select(REGION, MAKE, "n_vehicles", "n_known", F.when(F.col("n_known") > 0, F.col("range_sum") / F.col("n_known")).alias("mean_range"))
