"""Read a directory of landed files into the row format that `landed` parses.

Each row is either a whole per-request file or a single record from a large landing zone file.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.folders import Folder
from fleettrail.operators.joins import union_all
from fleettrail.schemas import TABLE_SCHEMAS
from fleettrail.scratch import materialize, scratch_path
from fleettrail.sinks.landing import LegacyLandingZone, NormalizedZone, RawZone
from fleettrail.sinks.tables import empty_dataframe
from fleettrail.sources.landed import (
    LEGACY,
    NORMALIZED,
    RAW,
    filter_landed_since,
    whole_files,
)

_ZONES = {RAW: RawZone, NORMALIZED: NormalizedZone, LEGACY: LegacyLandingZone}
# Matches a path through the last component that Spark's file listing may skip as hidden.
_HIDDEN_PATH_PATTERN = r"(?s)\A(.*/(?:[._][^/]*|[^/]*\._COPYING_))(?:/|\z)"
# File systems collapse the empty path component produced by an empty device id.
_NO_DEVICE_PATH_PATTERN = r"\A([a-z]+/[^/]+)(/\d{4}/\d\d/\d\d/[^/]+)\z"


def read_folder(
    spark: SparkSession,
    folder: str,
    *containers: str,
    since: datetime.date | None = None,
) -> DataFrame:
    """Read all files in the given containers, with paths relative to `folder`.

    Includes empty files and names starting with a dot or underscore, as device ids can.
    Files dated before `since` are not opened.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(folder)
    root = Folder(spark, folder).full_path().rstrip("/")
    dfs = [whole_files(empty_dataframe(spark, TABLE_SCHEMAS["landed_files"]))]
    for container in sorted(set(containers) & set(Folder(spark, root).names())):
        zone = _ZONES[container](spark, f"{root}/{container}")
        zone_dirs = {
            "_pending",
            *(load.path.rpartition("/")[2] for load in zone.loads()),
        }
        if set(Folder(spark, zone.path).names()) - zone_dirs:
            dfs.append(whole_files(_read_request_files(spark, root, container, since)))
        if zone.loads():
            records = zone.read_numbered(since)
            dfs.append(
                records.withColumn(
                    "file_path", _relative_path(_decode_uri("file_path"), root)
                )
            )
    return union_all(*dfs)


def _read_request_files(
    spark: SparkSession, root: str, container: str, since: datetime.date | None
) -> DataFrame:
    """Read request files, passing Spark hidden directories as roots and hidden files as copies."""
    listing = Folder(spark, f"{root}/{container}").files()
    listing = listing.select(
        _relative_path(F.col("path"), root).alias("file_path"), "length"
    )
    path = F.col("file_path")
    jsonl_listing = materialize(
        filter_landed_since(listing.filter(path.endswith(".jsonl")), since)
    )
    hidden_path = F.regexp_extract(path, _HIDDEN_PATH_PATTERN, 1)
    hidden_entries = jsonl_listing.filter(
        (hidden_path != "") & (F.col("length") > 0)
    ).select(hidden_path, hidden_path == path)
    is_file = dict(hidden_entries.distinct().collect())

    folders = [
        container,
        *(hidden_path for hidden_path in is_file if not is_file[hidden_path]),
    ]
    files = _read_whole_text_files(spark, [f"{root}/{folder}" for folder in folders])
    dfs = [
        files.withColumn("file_path", _relative_path(_decode_uri("file_path"), root)),
        jsonl_listing.filter(F.col("length") == 0).select(
            path, F.lit("").alias("file_text")
        ),
    ]
    if hidden_files := [hidden_path for hidden_path in is_file if is_file[hidden_path]]:
        staging_dir = scratch_path(spark)
        for index, hidden_path in enumerate(hidden_files):
            Folder(spark, f"{root}/{hidden_path}").copy_to(
                f"{staging_dir}/{index}.jsonl"
            )
        original_path = F.get(
            F.lit(hidden_files),
            F.regexp_extract(path, r"(\d+)\.jsonl\z", 1).cast("int"),
        )
        dfs.append(
            _read_whole_text_files(spark, [staging_dir]).withColumn(
                "file_path", original_path
            )
        )
    restored_path = F.regexp_replace(path, _NO_DEVICE_PATH_PATTERN, "$1/$2")
    return filter_landed_since(
        union_all(*dfs).withColumn("file_path", restored_path), since
    )


def _read_whole_text_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    # Disable globbing because device ids may contain glob metacharacters.
    reader = spark.read.option("__globPaths__", False)
    files = reader.text(
        folders, wholetext=True, recursiveFileLookup=True, pathGlobFilter="[!._]*.jsonl"
    )
    return files.select("_metadata.file_path", F.col("value").alias("file_text"))


def _decode_uri(uri: str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _relative_path(path: Column, root: str) -> Column:
    return F.substr(path, F.lit(len(root) + 2))
