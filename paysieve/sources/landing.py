"""Read and write the landing directory, which holds delivered CSV files before staging.

A delivery is a plain file. Lines delivered as a table are written in parallel to an `unpacked=<id>` directory. Each is
prefixed with its line number and URL-encoded file name, so file names and leading characters cannot affect reading.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.sources.files import HadoopFileSystem
from paysieve.sources.inputs import create_file_stream_reader

_UNPACKED_PREFIX = "unpacked="


def _extract_delivered_lines(text_df: DataFrame) -> DataFrame:
    """Parse landed lines into `file_name`, `line_no` and `line_text`. Only unpacked lines have a `line_no`."""
    is_unpacked = F.substring_index("_metadata.file_path", "/", -2).startswith(
        _UNPACKED_PREFIX
    )
    fields = F.when(is_unpacked, F.split("value", " ", 3))
    encoded_file_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.url_decode(F.coalesce(fields[1], encoded_file_name)).alias("file_name"),
        fields[0].cast("bigint").alias("line_no"),
        F.coalesce(fields[2], "value").alias("line_text"),
    )


def land_lines(lines_df: DataFrame, landing_dir: str) -> None:
    """Write delivered lines to the landing directory, skipping those already unpacked there.

    Output goes to a hidden directory that is renamed on completion, so an interrupted write never counts as landed.
    """
    spark = lines_df.sparkSession
    write_id = uuid4().hex
    fs = HadoopFileSystem(spark, landing_dir)
    if existing_dirs := fs.glob(f"{landing_dir}/{_UNPACKED_PREFIX}*"):
        landed_df = _extract_delivered_lines(
            spark.read.text(existing_dirs, recursiveFileLookup=True)
        )
        lines_df = lines_df.join(landed_df, ["file_name", "line_no"], "left_anti")
    prefixed_df = lines_df.select(
        F.concat_ws(" ", "line_no", F.url_encode("file_name"), "line_text")
    )
    prefixed_df.write.text(f"{landing_dir}/_{write_id}")
    fs.reveal(
        f"{landing_dir}/_{write_id}", f"{landing_dir}/{_UNPACKED_PREFIX}{write_id}"
    )


def stream_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream all lines from the landing directory as files arrive."""
    return _extract_delivered_lines(
        create_file_stream_reader(spark).text(landing_dir, recursiveFileLookup=True)
    )
