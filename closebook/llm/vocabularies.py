"""Load pretrained tokenizer files. They are read once on the driver and shipped with the tasks."""

import os

from pyspark.sql import SparkSession

from closebook.storage.files import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> str:
    """Read a file from a local or Spark-accessible folder, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    folder_uri = f"file:{os.path.abspath(folder)}" if os.path.isdir(folder) else folder
    return Folder(spark, folder_uri).read_text(name)
