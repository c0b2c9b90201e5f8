"""The keyed candle table: last-write-wins resolution, upserts on Parquet and named views.

Writes are appended as batches tagged with a write sequence; a read resolves
each primary key to its newest write.  Resolution is a hash aggregate with
``max_by(column, write_seq)`` per column, so it needs one exchange on the key
and never sorts whole partitions.  A replayed batch lands in its writer's
``batch_id`` partition with the same content, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.operators.candles import CANDLE_COLUMNS

VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "vwap"]
MINUTE_MS = 60_000


def nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def clean_candles(df: DataFrame) -> DataFrame:
    """Read NaN in any price, volume or vwap column as NULL."""
    return df.select(*[nan_to_null(c) if c in VALUE_COLUMNS else F.col(c) for c in df.columns])


def latest_by_key(df: DataFrame, key: list[str], seq_col: str = "write_seq",
                  keep_seq: bool = True) -> DataFrame:
    """Per key, the values of the row with the highest ``seq_col`` (last write wins)."""
    values = [c for c in df.columns if c not in key and c != seq_col]
    aggs = [F.max_by(c, seq_col).alias(c) for c in values]
    if keep_seq:
        aggs.append(F.max(seq_col).alias(seq_col))
    return df.groupBy(*key).agg(*aggs)


def current_candles(candle_log: DataFrame, window_sec: int | None = 60, on_grid: bool = True,
                    keep_seq: bool = False) -> DataFrame:
    """Current candles of one window size from a log of candle writes.

    Keeps rows of ``window_sec`` (all sizes when None), reads NaN as NULL,
    optionally drops timestamps off the window grid, and keeps the newest
    write per ``(product_id, [window_sec,] timestamp)``.
    """
    df = candle_log
    if window_sec is not None:
        df = df.filter(F.col("window_sec") == window_sec)
        if on_grid:
            df = df.filter(F.pmod(F.col("timestamp"), F.lit(window_sec * 1000)) == 0)
    cols = CANDLE_COLUMNS + ["write_seq"] + (["window_sec"] if window_sec is None else [])
    df = clean_candles(df.select(*cols))
    key = ["product_id", "timestamp"] + (["window_sec"] if window_sec is None else [])
    resolved = latest_by_key(df, key, "write_seq", keep_seq=keep_seq)
    order = (["window_sec"] if window_sec is None else []) + CANDLE_COLUMNS + (["write_seq"] if keep_seq else [])
    return resolved.select(*order)


def _date():
    return F.to_date(F.timestamp_millis("timestamp"))


class CandleTable:
    """A versioned candle table on plain Parquet, keyed by ``(window_sec, product_id, timestamp)``.

    Layout under ``root``::

        log/window_sec=<w>/writer=<job>/batch_id=<n>/        appended writes with write_seq
        compacted/window_sec=<w>/date=<yyyy-MM-dd>/gen=<g>/  resolved rows of a date as of compaction g
        dates/                                              (window_sec, date, gen) per compacted date
        manifest/                                           (gen, through, last_seq) rows

    Batch ids count per writer, so jobs that share a table never replace each
    other's batches.  A compaction rewrites only the dates its new log batches
    touched, into a new ``gen`` folder per date; other dates keep their earlier
    files.  Reads take, per date, the newest generation the manifest names plus
    each writer's later batches, and resolve by key, so a reader never sees a
    half-written generation and nothing being read is overwritten.  One
    compaction runs at a time.  Filters on ``window_sec`` prune both folders and
    filters on ``date`` prune the compacted rows; log files are sorted by product
    and time, so their row-group statistics skip most of a time-range read.
    """

    KEY = ["window_sec", "product_id", "timestamp"]
    LOG_SCHEMA = ("product_id STRING, timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                  "volume DOUBLE, vwap DOUBLE, write_seq BIGINT, window_sec INT, writer STRING, batch_id BIGINT")
    # Files of one compacted date: products are dealt to this many tasks.
    FILES_PER_DATE = 8

    def __init__(self, spark: SparkSession, root: str, name: str = "ohlc", version: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.version = version
        # Write sequence given to this object's last unnumbered batch.
        self._last_place: int | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def compacted_path(self) -> str:
        return f"{self.root}/compacted"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(jsc.hadoopConfiguration()).exists(p)

    def create_if_absent(self) -> "CandleTable":
        """Create an empty log when the table does not exist."""
        if not self._exists(self.log_path):
            (self.spark.createDataFrame([], self.LOG_SCHEMA).write.mode("append")
             .partitionBy("window_sec", "writer", "batch_id").parquet(self.log_path))
        return self

    def _log(self) -> DataFrame:
        return self.spark.read.schema(self.LOG_SCHEMA).parquet(self.log_path)

    def upsert(self, candles: DataFrame, batch_id: int | None = None, window_sec: int | None = None,
               seq_col: str | None = None, writer: str = "direct", unique_keys: bool = False) -> None:
        """Append one batch of candle writes.

        ``candles`` carries ``window_sec`` or all rows get ``window_sec``.
        ``seq_col`` orders writes (the newest wins).  Without it the whole
        batch is newer than everything written before, and duplicate keys
        inside it keep their largest values, deterministically.  With
        ``unique_keys`` the batch has no duplicates and is written without
        being grouped, in one pass.

        ``writer`` names the job; its ``batch_id`` values must increase, and
        None takes the next one.  Writing an earlier ``batch_id`` again replaces
        that batch and keeps its place in the order, so a replayed flush
        changes nothing.
        """
        self.create_if_absent()
        if batch_id is None:
            last = self._log().filter(F.col("writer") == writer).agg(F.max("batch_id")).first()[0]
            batch_id = 0 if last is None else last + 1
        df = clean_candles(candles)
        if window_sec is not None:
            df = df.withColumn("window_sec", F.lit(window_sec).cast("int"))
        if seq_col is None:
            if not unique_keys:
                df = df.groupBy(*self.KEY).agg(*[F.max(c).alias(c) for c in VALUE_COLUMNS])
            df = df.withColumn("write_seq", F.lit(self._place_in_order(writer, batch_id)).cast("bigint"))
        elif seq_col != "write_seq":
            df = df.withColumnRenamed(seq_col, "write_seq")
        df = df.select(*CANDLE_COLUMNS, F.col("write_seq").cast("bigint"), F.col("window_sec").cast("int"),
                       F.lit(writer).alias("writer"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        # A batch replaces only its own (window size, writer, batch) folders; every task writes one file
        # per window size, sorted so that row-group statistics bound product and time.
        (df.sortWithinPartitions("window_sec", "product_id", "timestamp").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("window_sec", "writer", "batch_id")
         .parquet(self.log_path))

    def _place_in_order(self, writer: str, batch_id: int) -> int:
        """Write sequence of an unnumbered batch: its own if it was written before, else above all others.

        What lies below the last known sequence needs no second look, so a stream of batches doesn't read its
        whole log for each of them.
        """
        own = (F.col("writer") == writer) & (F.col("batch_id") == batch_id)
        earlier = self._log().filter(own).agg(F.max("write_seq")).first()[0]
        if earlier is not None:
            return earlier
        manifest = self._manifest()
        compacted = manifest["last_seq"] if manifest is not None else None
        known = max([s for s in (self._last_place, compacted) if s is not None], default=None)
        newest = self._writes_above(known, manifest).agg(F.max("write_seq")).first()[0]
        self._last_place = max([s for s in (newest, known) if s is not None], default=0) + 1
        return self._last_place

    def _writes_above(self, seq: int | None, manifest) -> DataFrame:
        """Log rows that no compaction has taken in, above ``seq``; row-group statistics skip the files below it."""
        log = self._newer_than(manifest)
        return log if seq is None else log.filter(F.col("write_seq") > seq)

    def _manifest(self):
        if not self._exists(self.manifest_path):
            return None
        return self.spark.read.parquet(self.manifest_path).orderBy(F.col("gen").desc()).first()

    def _newer_than(self, manifest) -> DataFrame:
        """Log rows of batches that the manifest's compaction has not taken in."""
        log = self._log()
        for writer, batch in (manifest["through"] if manifest is not None else {}).items():
            log = log.filter((F.col("writer") != writer) | (F.col("batch_id") > batch))
        return log

    @property
    def dates_path(self) -> str:
        return f"{self.root}/dates"

    def compact(self) -> None:
        """Resolve the dates touched since the last compaction into a new generation of those dates.

        The touched dates' current rows (their compacted rows plus the newer
        log writes) are written under ``gen=<g>`` of each date, then the
        dates index and finally the manifest name the generation, so readers
        keep using the previous state until it is complete.  A retried
        compaction replaces its own ``gen`` folders.
        """
        previous = self._manifest()
        fresh = self._newer_than(previous)
        marks = fresh.groupBy("writer").agg(F.max("batch_id").alias("batch"), F.max("write_seq").alias("seq")).collect()
        if not marks:
            return
        gen = previous["gen"] + 1 if previous is not None else 1
        through = dict(previous["through"]) if previous is not None else {}
        through.update({r["writer"]: r["batch"] for r in marks})
        last_seq = max([r["seq"] for r in marks] + ([previous["last_seq"]] if previous is not None else []))
        fresh = fresh.drop("writer", "batch_id").withColumn("date", _date())
        touched = fresh.select("window_sec", "date").distinct()
        old = self._compacted(previous["gen"] if previous is not None else None)
        if old is not None:
            fresh = fresh.unionByName(old.join(touched, ["window_sec", "date"], "left_semi"))
        writes = fresh.select(*self.KEY, *VALUE_COLUMNS, "write_seq")
        current = latest_by_key(writes, self.KEY, keep_seq=True)
        part = F.pmod(F.hash("product_id"), F.lit(self.FILES_PER_DATE))
        (current.withColumn("date", _date()).withColumn("gen", F.lit(gen).cast("bigint"))
         .repartition("window_sec", "date", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_sec", "date", "gen").parquet(self.compacted_path))
        touched.withColumn("gen", F.lit(gen).cast("bigint")).write.mode("append").parquet(self.dates_path)
        (self.spark.createDataFrame([(gen, through, last_seq)], "gen LONG, through MAP<STRING, LONG>, last_seq LONG")
         .write.mode("append").parquet(self.manifest_path))

    def _compacted(self, gen: int | None) -> DataFrame | None:
        """Compacted rows as of generation ``gen``: each date's newest generation up to it.

        The per-date generation table has one row per window size and date
        (bounded by the calendar, not by the data).  It is read on the driver
        and turned into a predicate on the partition columns, so the scan
        lists and reads only each date's current folder.
        """
        if gen is None:
            return None
        latest = (self.spark.read.parquet(self.dates_path).filter(F.col("gen") <= gen)
                  .groupBy("window_sec", "date").agg(F.max("gen").alias("gen")).collect())
        groups: dict[tuple, list] = {}
        for r in latest:
            groups.setdefault((r["window_sec"], r["gen"]), []).append(r["date"])
        keep = F.lit(False)
        for (w, g), dates in groups.items():
            keep = keep | ((F.col("window_sec") == w) & (F.col("gen") == g) & F.col("date").isin(dates))
        return self.spark.read.parquet(self.compacted_path).filter(keep).drop("gen")

    def raw_writes(self) -> DataFrame:
        self.create_if_absent()
        manifest = self._manifest()
        log = self._newer_than(manifest).drop("writer", "batch_id")
        return log if manifest is None else log.unionByName(self._compacted(manifest["gen"]).drop("date"))

    def read(self, window_sec: int | None = None, with_seq: bool = False) -> DataFrame:
        """Current rows: the newest write per key, for one window size or all."""
        writes = self.raw_writes()
        if window_sec is not None:
            writes = writes.filter(F.col("window_sec") == window_sec)
        writes = writes.select(*self.KEY, *VALUE_COLUMNS, "write_seq")
        resolved = latest_by_key(writes, self.KEY, keep_seq=True)
        cols = ["window_sec"] + CANDLE_COLUMNS + (["write_seq"] if with_seq else [])
        if window_sec is not None:
            cols = cols[1:]
        return resolved.select(*cols)


# Named, versioned views over candle tables, as ``view name -> (table, window_sec)``.
_VIEWS: dict[str, tuple[str, int]] = {}


def register_feature_view(spark: SparkSession, candles: DataFrame, name: str, version: int,
                          window_sec: int) -> str:
    """Register ``candles`` as the temp view ``<name>_v<version>`` bound to one window size.

    A view that is bound to another window size is not bound anew; ask for a new version instead.
    """
    view = f"{name}_v{version}"
    if _VIEWS.get(view, (name, window_sec))[1] != window_sec:
        raise ValueError(f"feature view {view} is bound to {_VIEWS[view][1]}-second candles, not {window_sec}")
    candles.createOrReplaceTempView(view)
    _VIEWS[view] = (name, window_sec)
    return view


def read_feature_view(spark: SparkSession, name: str, version: int, window_sec: int) -> DataFrame:
    """Every row and column of a registered view; fails if it is bound to another window size."""
    view = f"{name}_v{version}"
    if view not in _VIEWS:
        raise ValueError(f"feature view {view} is not registered")
    bound = _VIEWS[view][1]
    if bound != window_sec:
        raise ValueError(f"feature view {view} is bound to {bound}-second candles, not {window_sec}")
    return spark.table(view)
