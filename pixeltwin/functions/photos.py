"""Decode JPEG and GIF bytes in the executor JVMs, using the same codecs as Spark's image data source.

That data source only reads whole folders, so ``PhotoToBitmap.java`` exposes the codecs as a column function. It is
compiled on first use with Spark's bundled Janino compiler, so installing this package requires no build step.
"""

import io
import threading
import zipfile
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.files import Folder

# Magic bytes of JPEG and GIF files.
PHOTO_SIGNATURES = (b"\xff\xd8\xff", b"GIF")

_COMPILE_LOCK = threading.Lock()
_CONVERTERS_BY_APP = {}


def _compile_and_distribute(spark: SparkSession):
    jvm = spark._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath("PhotoToBitmap.java").read_text())
    with zipfile.ZipFile(jar := io.BytesIO(), "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    jar_dir = new_scratch_path(spark, "decoder")
    Folder(spark, jar_dir).create("pixeltwin-photos.jar", jar.getvalue())
    spark.sparkContext._jsc.addJar(f"{jar_dir}/pixeltwin-photos.jar")
    return compiler.getClassLoader().loadClass("pixeltwin.PhotoToBitmap").newInstance()


def convert_photo_to_bmp(spark: SparkSession, file_bytes: Column) -> Column:
    """Convert JPEG and GIF files to BMP, or to null if they are corrupt. Other files pass through unchanged."""
    with _COMPILE_LOCK:
        if (app_id := spark.sparkContext.applicationId) not in _CONVERTERS_BY_APP:
            _CONVERTERS_BY_APP[app_id] = _compile_and_distribute(spark)
    bitmap = Column(_CONVERTERS_BY_APP[app_id].appliedTo(file_bytes._jc))
    return F.when(
        F.substring(file_bytes, 1, 3).isin(*PHOTO_SIGNATURES), bitmap
    ).otherwise(file_bytes)
