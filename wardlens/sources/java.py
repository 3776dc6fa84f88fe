"""Compile the package's Java functions on first use with Spark's bundled Janino compiler."""

import io
import threading
import zipfile
from collections.abc import Mapping
from importlib import resources
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from wardlens.session import get_shared_dir
from wardlens.sources.filesystem import exists, create_file_atomically

_compile_lock = threading.Lock()
_classes_by_application = WeakKeyDictionary()


def _distribute_classes(
    spark: SparkSession, name: str, bytecodes: Mapping[str, bytes]
) -> None:
    """Package the classes in a JAR and register it for the lifetime of the application.

    Session-scoped artifacts are unsuitable: Spark deletes them when any clone of the session is
    cleaned up.
    """
    path = f"{get_shared_dir(spark)}/{name}.jar"
    if not exists(spark, path):
        jar = io.BytesIO()
        with zipfile.ZipFile(jar, "w") as archive:
            for class_name, bytecode in bytecodes.items():
                archive.writestr(f"{class_name}.class", bytecode)
        create_file_atomically(spark, path, jar.getvalue())
        spark._jsc.addJar(path)


def load_java_function(spark: SparkSession, name: str) -> JavaObject:
    """Instantiate the class in ``<name>.java`` and make the class available to all executors."""
    with _compile_lock:
        classes = _classes_by_application.setdefault(spark.sparkContext, {})
        if name not in classes:
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(
                resources.files(__package__).joinpath(f"{name}.java").read_text()
            )
            _distribute_classes(spark, name, compiler.getBytecodes())
            classes[name] = compiler.getClassLoader().loadClass(name)
    return classes[name].newInstance()
