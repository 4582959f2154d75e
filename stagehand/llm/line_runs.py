"""Dropping lines that earlier documents already hold, one batch of documents at a time.

Menus, licence notes and other boilerplate repeat from page to page. The first document that holds a line keeps it;
all later ones lose it. What has been seen is kept as sorted runs of line hashes:

1. A batch's lines are hashed to 128 bits, and the smallest ``doc_id`` of each hash claims the line.
2. Claims that an older run already holds are removed by one merge join for each run. Runs are bucketed and sorted by
   hash, so only the new batch is shuffled.
3. The rest is written as a run of its own. After ``FANOUT`` runs of a level, these are merged into one run of the next
   level, so that the number of runs grows with the logarithm of the number of batches.

A line stays where the claim names its own document. That join is on the hash and the document together, so a line that
very many documents share is spread over all tasks. All steps are built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.bind import bind
from stagehand.llm.store import stored
from stagehand.workspace import unique_name

FANOUT = 3
#: Shorter lines, such as a bracket or a date, repeat by chance and stay.
MIN_CHARS = 10
_HASH = ["line", "proof"]
_RUN_NAME = re.compile(r"run-(\d+)-(\d+)-(\d+)")


@dataclass(frozen=True)
class Run:
    """The claims of the batches ``first`` to ``last``, in ``buckets`` buckets."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"run-{self.first}-{self.last}-{self.buckets}"

    def covers(self, other: Run) -> bool:
        return self.first <= other.first and other.last <= self.last and self != other


class LineRuns:
    """The lines seen so far, in a folder that all executors share.

    A new object on the same folder continues where the last one ended. Merged runs leave the runs that they replace
    in the folder; ``replaced`` lists them for a clean-up job.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None) -> None:
        """``buckets``: of new runs; by default the session's number of shuffle partitions."""
        self.spark, self.folder = spark, folder.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        complete = self._complete()
        self.replaced = [r for r in complete if any(o.covers(r) for o in complete)]
        self.runs = sorted((r for r in complete if r not in self.replaced), key=lambda r: r.first)

    def _complete(self) -> list[Run]:
        """Runs in the folder whose write has ended."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/run-*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return [Run(*map(int, _RUN_NAME.fullmatch(f.getPath().getParent().getName()).groups())) for f in found]

    def _write(self, claims: DataFrame, run: Run) -> None:
        table = unique_name("line_run")
        placed = claims.select(*_HASH, "doc_id").repartition(run.buckets, *_HASH)
        rows = placed.write.bucketBy(run.buckets, *_HASH).sortBy(*_HASH).mode("overwrite").format("parquet")
        rows.option("path", f"{self.folder}/{run.name}").saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")  # the files stay

    def _read(self, run: Run, id_type: str) -> tuple[str, DataFrame]:
        """A table name, to be dropped after use, and the run's rows as they lie in their buckets."""
        table, by = unique_name("line_run"), ", ".join(_HASH)
        self.spark.sql(
            f"CREATE TABLE {table} (line BIGINT, proof BIGINT, doc_id {id_type}) USING parquet "
            f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {run.buckets} BUCKETS LOCATION '{self.folder}/{run.name}'"
        )
        return table, self.spark.table(table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch and return the lines it loses: ``doc_id``, ``version`` of the text, and ``dropped`` line numbers.

        Adding a batch again, for instance after a failure, gives the same answer: a document does not lose lines that
        it claimed itself.
        """
        id_type = docs.schema["doc_id"].dataType.simpleString()
        held = stored(line_hashes(docs), "line_hashes")
        claims = held.groupBy(*_HASH).agg(F.min("doc_id").alias("doc_id"))
        opened = [self._read(run, id_type) for run in self.runs]
        for _, seen in opened:
            taken = seen.select(*_HASH, F.col("doc_id").alias("owner"))
            same = (claims["line"] == taken["line"]) & (claims["proof"] == taken["proof"]) & (claims["doc_id"] != taken["owner"])
            claims = claims.join(taken, same, "left_anti")
        number = max([r.last for r in self.runs], default=-1) + 1
        run = Run(number, number, self.buckets)
        self._write(claims, run)
        own, rows = self._read(run, id_type)
        lost = held.join(rows, [*_HASH, "doc_id"], "left_anti").groupBy("doc_id", "version")
        dropped = stored(lost.agg(F.collect_set("place").alias("dropped")), "dropped_lines")
        for table in [own, *(name for name, _ in opened)]:
            self.spark.sql(f"DROP TABLE {table}")
        self.runs.append(run)
        self._compact(id_type)
        return dropped

    def _compact(self, id_type: str) -> None:
        """Merge the newest runs while ``FANOUT`` of them cover equally many batches."""
        while len(self.runs) >= FANOUT and len({r.last - r.first for r in self.runs[-FANOUT:]}) == 1:
            parts = self.runs[-FANOUT:]
            merged = Run(parts[0].first, parts[-1].last, self.buckets)
            opened = [self._read(run, id_type) for run in parts]
            # A batch that was added twice has claimed its lines twice.
            rows = reduce(DataFrame.unionByName, [rows for _, rows in opened]).groupBy(*_HASH).agg(F.min("doc_id").alias("doc_id"))
            self._write(rows, merged)
            for table, _ in opened:
                self.spark.sql(f"DROP TABLE {table}")
            self.runs[-FANOUT:] = [merged]
            self.replaced += parts


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def line_hashes(docs: DataFrame) -> DataFrame:
    """A row for each line that can be dropped: ``doc_id``, ``version``, ``place`` and the hash (``line``, ``proof``).

    Lines count as equal if they differ only in white space at the ends and in the case of A to Z.
    """
    text = _text()
    # lower() also changes letters beyond A to Z; a text without any takes the quicker way.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(F.split(lower, "\n")).alias("place", "raw"))
    keys = lines.select("doc_id", "version", "place", F.btrim("raw", F.lit(" \t\n\x0b\x0c\r")).alias("key")).where(F.char_length("key") >= MIN_CHARS)
    return keys.select("doc_id", "version", "place", F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("proof"))


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without its ``dropped`` lines, ``n_lines`` before and ``n_dropped``, for each row of ``docs``."""
    texts = docs.select("doc_id", _text().alias("text")).withColumn("version", F.xxhash64("text"))

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(places, lambda k: F.get(lines, k)), "\n")

    return texts.join(dropped, ["doc_id", "version"], "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(bind(F.split("text", "\n"), kept)).alias("text"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(docs: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Drop each line of ``docs`` that a document with a smaller ``doc_id`` holds, as ``without_lines`` returns it.

    ``folder`` is new or empty and takes the runs. The documents are added in ``batches`` parts of about equal number, in the order
    of their ids. A NULL text is one empty line. Rows without an id keep all their lines and claim none; rows with
    the same id count as one document. An empty table gives an empty result. Other columns are left out.
    """
    runs = LineRuns(docs.sparkSession, folder)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 10_000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        part = docs if low is None else docs.where(F.col("doc_id") > low)
        parts.append(runs.add(part if high is None else part.where(F.col("doc_id") <= high)))
    return without_lines(docs, reduce(DataFrame.unionByName, parts))
