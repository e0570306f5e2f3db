"""Queries for each stage of the pipeline from decoded images to fingerprints."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import FULL_SIZE, HASH_SIZES
from pixeltwin.operators import pictures
from pixeltwin.operators.pruning import deduplicate_by
from pixeltwin.plans.ingest import hash_pictures
from pixeltwin.runtime import new_scratch_path, repartition_small_input
from pixeltwin.sources.snapshots import QUARANTINE
from pixeltwin.sources.tables import read_table

GRAYSCALE_SQL = """
SELECT DISTINCT url, height, width,
       CASE WHEN channels = 1 THEN pixels ELSE list_transform(range(height * width), lambda i:
           (114 * pixels[3 * i + 1] + 587 * pixels[3 * i + 2] + 299 * pixels[3 * i + 3] + 500) // 1000) END AS grey
FROM pictures
WHERE height > 0 AND width > 0 AND channels IN (1, 3) AND len(pixels) = height::HUGEINT * width * channels
  AND len(list_filter(pixels, lambda value: value BETWEEN 0 AND 255)) = len(pixels)"""


def _read_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "pictures"))


def _deduplicate_readable(df: DataFrame) -> DataFrame:
    return df.filter("readable").drop("readable").dropDuplicates(["url"])


def grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid image to grayscale."""
    deduplicated_df = deduplicate_by(read_table(spark, data_dir, "pictures"), "url")
    return pictures.to_grayscale(deduplicated_df).filter("readable").drop("readable")


def resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each valid image to a grayscale thumbnail of 32 rows by 33 columns."""
    return _deduplicate_readable(
        pictures.compute_thumbnails(
            _read_pictures(spark, data_dir), FULL_SIZE, FULL_SIZE + 1
        )
    )


def gradient_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's unpacked hash bits, set where thumbnail brightness increases from left to right."""
    return _deduplicate_readable(
        pictures.compute_gradient_bits(_read_pictures(spark, data_dir))
    )


def dhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference hash (dHash) of each image at sizes 8 and 32."""
    return hash_pictures(
        _read_pictures(spark, data_dir), new_scratch_path(spark, "fingerprints")
    ).read("fingerprints")


def jpeg_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each photo at sizes 8 and 32, using averaged thumbnails so that recompressed copies match."""
    photos_df = repartition_small_input(read_table(spark, data_dir, "photo_files"))
    snapshot = hash_pictures(
        photos_df, new_scratch_path(spark, "photo-fingerprints"), averaged=True
    )
    hashes_df = snapshot.read("fingerprints").selectExpr(
        "url", "hash_size", "true AS readable", "hash_hex"
    )
    return hashes_df.union(
        snapshot.read(QUARANTINE).selectExpr(
            "url", f"explode(array{HASH_SIZES})", "false", "NULL"
        )
    )


def edit_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fingerprint robustness to common image edits at both hash sizes."""
    return pictures.edit_robustness(_read_pictures(spark, data_dir))
