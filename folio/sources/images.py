"""Screening uploaded image files by name extension and header bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions the shop accepts, compared case-sensitively, and the type each must show.
ALLOWED = {".jpg": "jpeg", ".png": "png"}
# File signatures: JPEG starts FF D8 FF; PNG starts 89 50 4E 47 0D 0A 1A 0A.
SIGNATURES = {"jpeg": "FFD8FF", "png": "89504E470D0A1A0A"}
TASKS_PER_CORE = 8  # at most so many tasks read a folder


def image_file_screen(spark: SparkSession, folder: str, mode: str = "reference") -> DataFrame:
    """file_name, extension, detected type and accepted for every file in ``folder``.

    ``reference``: the extension must be ``.jpg`` or ``.png`` exactly and match
    the detected type (``.jpeg`` never passes). ``corrected``: the extension is
    lower-cased and ``.jpeg`` counts as ``.jpg`` first.
    """
    # Spark puts only some 30 small files into a task; a large folder would become mostly task overhead.
    files = spark.read.format("binaryFile").load(folder).select("path", "content").coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    head = F.hex(F.substring("content", 1, 8))
    detected = F.when(head.startswith(SIGNATURES["png"]), F.lit("png")) \
        .when(head.startswith(SIGNATURES["jpeg"]), F.lit("jpeg"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    if mode != "reference":
        ext = F.regexp_replace(F.lower(ext), r"^\.jpeg$", ".jpg")
    wanted = F.lit(None).cast("string")
    for extension, kind in ALLOWED.items():
        wanted = F.when(ext == extension, F.lit(kind)).otherwise(wanted)
    return files.select(name.alias("file_name"), ext.alias("extension"), detected.alias("detected"),
                        F.coalesce(wanted == detected, F.lit(False)).alias("accepted"))


def accepted_image_rows(screened: DataFrame, url_prefix: str) -> DataFrame:
    """Accepted files as unattached image rows (no product)."""
    return screened.where("accepted").select(
        F.sha2(F.col("file_name"), 256).substr(1, 36).alias("id"),
        F.concat(F.lit(url_prefix), F.col("file_name")).alias("image_url"),
        F.col("file_name").alias("filename"), F.lit(None).cast("string").alias("product_id"))
