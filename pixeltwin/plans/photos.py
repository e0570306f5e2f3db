"""Build a photo index whose fingerprints are robust to JPEG recompression.

The default thumbnail samples only a few pixels, so it is sensitive to compression noise. This index uses area
averaging instead and records that setting, so every search hashes its probes the same way.
"""

from pyspark.sql import SparkSession

from pixeltwin.functions.hashes import DEFAULT_RADIUS, SHORT_SIZE
from pixeltwin.operators.hash_keys import HashFormat
from pixeltwin.operators.pictures import compute_hex_fingerprints
from pixeltwin.plans.full_index import index_fingerprints
from pixeltwin.sources.objects import ObjectSource, open_object_store
from pixeltwin.sources.snapshots import Snapshot


def index_photos(
    spark: SparkSession,
    photos: ObjectSource,
    output: str,
    hash_size: int = SHORT_SIZE,
    max_radius: int = DEFAULT_RADIUS,
) -> Snapshot:
    """Build a lossless index of every file in a store, without using a manifest. Undecodable files are quarantined."""
    hash_format = HashFormat(hash_size, averaged=True)
    hashed = compute_hex_fingerprints(
        open_object_store(spark, photos).all_pictures(spark), hash_format, ["url"]
    )
    return index_fingerprints(
        hashed.selectExpr("*", "0L AS seq"), output, hash_format, max_radius
    )
