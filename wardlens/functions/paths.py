"""Column expressions for X-ray file paths. The path separator is ``/``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

XRAY_SUFFIX = ".jpg"


def is_xray(path: Column) -> Column:
    """Return whether a path has the X-ray extension (case-sensitive). Contents are not checked."""
    return path.endswith(XRAY_SUFFIX)


def base_name(path: Column) -> Column:
    """Return the file name without its parent directories."""
    return F.substring_index(path, "/", -1)


def file_id(path: Column) -> Column:
    """Return an X-ray's metadata ID: its file name with every ``.jpg`` removed."""
    return F.replace(base_name(path), F.lit(XRAY_SUFFIX), F.lit(""))


def rebase_path(path: Column, root: str) -> Column:
    """Replace the directory part of a path with ``root``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), base_name(path))
