"""Landing CSV exports: choosing a source per export, scanning and publishing.

Exports arrive as a listing of stored objects (``path``, ``length``,
``content``), such as ``spark.read.format("binaryFile")`` gives. Each export
(``dataset``) has candidate URIs in priority order: an object-store primary
and a local fallback. The first candidate that exists is used, even when it
is empty.

:mod:`routewise.sources.csvfile` turns the files into records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.config import ship_package
from routewise.functions.jsoncodec import to_json_keep_nulls
from routewise.schemas import CUSTOMER_FIELDS
from routewise.sources import csvfile

#: Credentials provider for unsigned (anonymous) object-store reads.
ANONYMOUS_S3_PROVIDER = "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"

def csv_records(files: DataFrame) -> DataFrame:
    """One row per CSV record: path, line_no of its first line, fields by header name."""
    return csvfile.read_records(files)


def csv_rejects(files: DataFrame) -> DataFrame:
    """Lines that are not valid UTF-8, with their bytes."""
    return csvfile.read_rejects(files)


def csv_header_names(files: DataFrame, expected: Sequence[str] = CUSTOMER_FIELDS) -> DataFrame:
    """Declared field names of each non-empty file, and whether they are exactly ``expected``."""
    want = F.array(*[F.lit(n) for n in sorted(expected)])
    return csvfile.read_names(files).select(
        "path", "names", (F.array_sort("names") == want).alias("matches_schema")
    )


def choose_sources(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset: the existing candidate with the smallest priority.

    Only the ``path`` column of the listing is read. ``uri``, ``priority`` and
    ``fallback`` are null when no candidate exists; ``fallback`` is true when
    the chosen priority is not the dataset's smallest.
    """
    paths = files.select(F.col("path").alias("uri"))
    existing = candidates.join(paths, on="uri", how="left_semi")
    chosen = existing.groupBy("dataset").agg(
        F.min_by(F.struct("uri", "priority"), "priority").alias("c")
    )
    listed = candidates.groupBy("dataset").agg(F.min("priority").alias("first_priority"))
    return listed.join(chosen, on="dataset", how="left").select(
        "dataset",
        F.col("c.uri").alias("uri"),
        F.col("c.priority").cast("int").alias("priority"),
        F.when(F.col("c").isNotNull(), F.col("c.priority") != F.col("first_priority")).alias("fallback"),
    )


def chosen_files(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """The listing rows of each dataset's chosen source, with ``dataset``."""
    chosen = choose_sources(candidates, files).where(F.col("uri").isNotNull())
    return files.join(chosen.select("dataset", F.col("uri").alias("path")), on="path")


def export_messages(exports: DataFrame) -> DataFrame:
    """Messages the publisher sends for ``exports`` (dataset, path, content): one per record.

    ``value`` is a JSON object with every header name as key and the field as
    a string, null for fields the record lacks. Records are never deduplicated.
    """
    return csvfile.read_records(exports, carry=["dataset"]).select(
        "dataset", "path", "line_no", to_json_keep_nulls(F.col("fields")).alias("value")
    )


def encode_messages(files: DataFrame) -> DataFrame:
    """Every record of every file as the JSON message the publisher would send."""
    return csv_records(files).select("path", "line_no", to_json_keep_nulls(F.col("fields")).alias("value"))


def publish_counts(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset: chosen uri, messages published and lines rejected (0 without a source)."""
    counts = csvfile.count_lines(chosen_files(candidates, files), carry=["dataset"]).drop("path")
    return (
        choose_sources(candidates, files)
        .join(counts, on="dataset", how="left")
        .select(
            "dataset",
            "uri",
            F.coalesce("records", F.lit(0)).alias("published"),
            F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
        )
    )


def fallback_differences(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset with two or more existing copies: records the best two share, and those only one has.

    Records are equal when their field names and values are; each is counted as often as it stands.
    """
    paths = files.select(F.col("path").alias("uri"))
    existing = candidates.join(paths, "uri", "left_semi").groupBy("dataset")
    ranked = existing.agg(F.array_sort(F.collect_set(F.struct("priority", "uri"))).alias("copies"))
    pairs = ranked.where(F.size("copies") > 1).select(
        "dataset", F.col("copies")[0]["uri"].alias("primary_uri"), F.col("copies")[1]["uri"].alias("fallback_uri")
    )
    sides = pairs.select(
        "dataset", F.explode(F.create_map(F.lit("primary"), "primary_uri", F.lit("fallback"), "fallback_uri")).alias("side", "path")
    )
    records = csvfile.read_records(files.join(sides, "path"), carry=["dataset", "side"])
    counted = records.groupBy("dataset", F.array_sort(F.map_entries("fields")).alias("record")).agg(
        F.count_if(F.col("side") == "primary").alias("p"), F.count_if(F.col("side") == "fallback").alias("f")
    )
    both = F.least("p", "f")
    sums = counted.groupBy("dataset").agg(
        F.sum(both).alias("in_both"), F.sum(F.col("p") - both).alias("only_primary"), F.sum(F.col("f") - both).alias("only_fallback")
    )
    return pairs.join(sums, "dataset", "left").fillna(0, ["in_both", "only_primary", "only_fallback"])


def customer_records(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Publishable records of the chosen sources with the six customer fields
    taken by exact header name (a header lacking a name gives null)."""
    records = csvfile.read_records(chosen_files(candidates, files), carry=["dataset"])
    return records.select(
        "dataset", "path", "line_no", *[F.col("fields").getItem(f).alias(f) for f in CUSTOMER_FIELDS]
    )


def object_store_files(files: DataFrame) -> DataFrame:
    """Listing rows stored on the object store (``s3a://`` URIs)."""
    return files.where(F.col("path").startswith("s3a://"))


def read_object_store(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """List and read objects from a public bucket without signing requests.

    The anonymous credentials provider is set as a read option, so it applies
    to this read only; no credentials are configured or needed.
    """
    return (
        spark.read.format("binaryFile")
        .option("fs.s3a.aws.credentials.provider", ANONYMOUS_S3_PROVIDER)
        .load(list(uris))
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def read_location(uri: str) -> bytes:
    """The content of one stored object; ``s3a://`` objects are read without signing requests."""
    from pyarrow import fs

    scheme, _, rest = uri.partition("://")
    if scheme in ("s3", "s3a", "s3n"):
        region = fs.resolve_s3_region(rest.partition("/")[0])
        system, path = fs.S3FileSystem(anonymous=True, region=region), rest
    else:
        system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as stored:
        return stored.read()


def fetch_exports(candidates: DataFrame, read: Callable[[str], bytes] = read_location) -> DataFrame:
    """Read each dataset's first readable source, trying its uris by rising priority.

    Tasks read the files, since Spark's own readers fail as a whole when one
    file does. Any error moves on to the next uri. One row per dataset:
    dataset, path and content (null when no source can be read), and
    ``failures``, the uris that failed with their errors. The choice is made
    anew whenever the result is computed, so write it before use.
    """
    spark = candidates.sparkSession
    ship_package(spark)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, failures = (None, None), []
                for source in row["sources"]:
                    try:
                        found = source["uri"], read(source["uri"])
                        break
                    except Exception as error:
                        failures.append(f"{source['uri']}: {error}")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["dataset"]], pa.string()),
                        pa.array([found[0]], pa.string()),
                        pa.array([found[1]], pa.binary()),
                        pa.array([failures], pa.list_(pa.string())),
                    ],
                    names=["dataset", "path", "content", "failures"],
                )

    # A stated number of partitions keeps adaptive execution from merging the reads into one task.
    spread = candidates.repartition(spark.sparkContext.defaultParallelism, "dataset")
    ranked = spread.groupBy("dataset").agg(F.array_sort(F.collect_set(F.struct("priority", "uri"))).alias("sources"))
    return ranked.mapInArrow(fetch, "dataset string, path string, content binary, failures array<string>")


#: Reference statement for :func:`choose_sources`, in standard SQL over the
#: tables registered under their own names.
CHOSEN_SOURCES_SQL = """
WITH existing AS (
    SELECT * FROM source_candidates WHERE uri IN (SELECT path FROM landing_files)),
chosen AS (
    SELECT dataset, arg_min(uri, priority) AS uri, min(priority) AS priority
    FROM existing GROUP BY dataset),
listed AS (
    SELECT dataset, min(priority) AS first_priority FROM source_candidates GROUP BY dataset)
SELECT listed.dataset, chosen.uri, chosen.priority,
       CASE WHEN chosen.uri IS NULL THEN NULL ELSE chosen.priority <> listed.first_priority END AS fallback
FROM listed LEFT JOIN chosen ON listed.dataset = chosen.dataset
"""
