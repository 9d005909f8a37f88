"""Shards of near equal size through a fixed set of virtual slots.

Records hash into thousands of slots whose number never changes.  Bytes are summed for each slot, and a
small map sends each slot to a shard.  Only that map decides where records live: it is stored under a
version number, and rebalancing writes a new version in which as few slots as possible change shard.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.common import stored
from ledgerline.session import work_folder

SLOTS = 8192  # fixed for the life of a data set
RECORD_BYTES = 8  # what each record takes besides its text


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Size, text checksum and virtual slot of each document.  A null text has no bytes.

    The checksum takes part in the slot's hash, so rows without an id do not all meet in one slot.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def slot_loads(records: DataFrame) -> DataFrame:
    """Rows and bytes of each virtual slot."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("slot_rows"), F.sum("size").alias("slot_bytes"))


def assign_slots(loads: DataFrame, shards: int, current: DataFrame | None = None,
                 tolerance: float = 0.01) -> DataFrame:
    """A shard for each slot, so that the shards' bytes are near equal.

    Slots are taken from the largest to the smallest.  A slot stays in the shard that ``current`` (an
    earlier map) gives it while that shard holds no more than its share and ``tolerance``; otherwise it
    goes to the shard with the fewest bytes so far.  The fold runs over one array with an entry for each
    slot, whose number is fixed, so it does not grow with the data.
    """
    if current is None:
        loads = loads.withColumn("held", F.lit(None).cast("int"))
    else:
        held = current.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("held"))
        loads = loads.join(F.broadcast(held), "virtual_slot", "left")
    ranked = loads.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("slot_bytes")).alias("less"), "virtual_slot", "held",
                                             "slot_rows", "slot_bytes"))).alias("ranked"),
        (F.sum("slot_bytes") / shards * (1 + tolerance)).alias("share"))
    room = "element_at(done.loads, x.held + 1) + x.slot_bytes <= share"
    chosen = f"IF(x.held IS NOT NULL AND {room}, x.held, array_position(done.loads, array_min(done.loads)) - 1)"
    return ranked.selectExpr("ranked", f"""
        aggregate(
            ranked,
            named_struct('loads', array_repeat(0L, {shards}), 'shards', CAST(array() AS array<int>)),
            (done, x) -> named_struct(
                'loads', transform(done.loads, (load, i) -> load + IF(i = {chosen}, x.slot_bytes, 0L)),
                'shards', concat(done.shards, array(CAST({chosen} AS int))))
        ).shards AS shards""").selectExpr("inline(arrays_zip(ranked, shards))").select(
        "ranked.virtual_slot", F.col("shards").alias("shard"), "ranked.slot_rows", "ranked.slot_bytes")


def store_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a map under its version and read it back; a version that exists is never overwritten."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("error").parquet(path)
    return read_slot_map(slot_map.sparkSession, folder, version)


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}").withColumn("map_version", F.lit(version))


def latest_version(spark: SparkSession, folder: str) -> int:
    """The greatest version of the maps under ``folder``, 0 if there is none."""
    try:
        return spark.read.parquet(folder).agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def rebalance(loads: DataFrame, shards: int, folder: str) -> DataFrame:
    """Edit the latest map under ``folder`` for the present loads and number of shards, and store it as the next version.

    Slots move only where a shard is overfull or gone.  Earlier versions stay readable.
    """
    spark = loads.sparkSession
    version = latest_version(spark, folder)
    current = read_slot_map(spark, folder, version) if version else None
    return store_slot_map(assign_slots(loads, shards, current), folder, version + 1)


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """The shard of each record and its position there, counted from 0 without gaps.

    Records are ordered by slot, and by document id within a slot, so no task sorts a whole shard.  The map
    has at most one row for each slot and is therefore broadcast.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.withColumn("start", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("rank", F.row_number().over(within))
            .join(F.broadcast(starts.select("virtual_slot", "shard", "start", "map_version")), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("rank") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"))


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    ``folder`` keeps the versions of the slot map from run to run, so that few records move; without it the map is new.

    Returns a row for each document: doc_id, size (text bytes and 8), text_crc32, the law that holds
    (``bytes``), shard, slot (position in the shard) and grown_shard (null under this law), with the virtual
    slot and the map's version.  Null ids and texts, empty texts and repeated rows are placed like all others;
    an empty table gives no rows; columns other than doc_id and text are ignored.
    """
    records = stored(sized_records(docs, slots), "sized-records")
    folder = folder or work_folder(docs.sparkSession, "slot-map")
    return place_records(records, rebalance(slot_loads(records), shards, folder))


def sharded_documents_query(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The documents table in 24 shards of near equal bytes."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"), shards)
