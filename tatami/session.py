"""Making the package importable where Spark runs its Python workers.

Only page parsing runs Python on the executors, and it needs this package there. When the
package is installed on every node (the normal deployment) nothing is done. When it is used
from a source checkout, it is zipped once per application into the shared checkpoint folder
and added with ``SparkContext.addPyFile``, which distributes it to every executor.
"""

from __future__ import annotations

import os
import zipfile
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tatami.sources.storage import checkpoint_dir, new_run_id

_SHIPPED: set[str] = set()


def _installed(package_dir: str) -> bool:
    return any(part in ("site-packages", "dist-packages") for part in package_dir.split(os.sep))


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Add this package to the executors' Python path once per application if needed."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if _installed(package_dir):
        _SHIPPED.add(app)
        return
    shared = urlparse(checkpoint_dir(spark))
    if shared.scheme not in ("", "file"):
        _SHIPPED.add(app)
        return
    target = os.path.join(shared.path, f"tatami-{new_run_id()}.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
